-- Value reported by the most distinct sources per normalized key and attribute.
{normalized_claims}
, s AS (SELECT email, attribute, value, count(DISTINCT sourceid) AS support FROM claims GROUP BY 1, 2, 3),
t AS (SELECT email, attribute, count(DISTINCT sourceid) AS total_sources FROM claims GROUP BY 1, 2)
SELECT s.email, s.attribute, arg_max(s.value, (s.support, s.value)) AS value, max(s.support) AS support,
       any_value(t.total_sources) AS total_sources
FROM s JOIN t ON s.email = t.email AND s.attribute = t.attribute
GROUP BY s.email, s.attribute
