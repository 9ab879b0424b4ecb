-- Greatest value per key and attribute, compared by the narrowest type that fits the whole attribute.
{family_rows}
, claims AS (
  SELECT trim(lower(email), ' ') AS email, attribute, trim(entry, ' ') AS v FROM family
  WHERE email IS NOT NULL AND entry IS NOT NULL AND lower(trim(entry, ' ')) NOT IN ('', 'null', 'value', 'n/a', 'unknown')
    AND NOT starts_with(lower(trim(entry, ' ')), 'value_')
), read_ AS (
  SELECT *, CASE WHEN lower(v) IN ('y', 'yes', 'true', '1') THEN true WHEN lower(v) IN ('n', 'no', 'false', '0') THEN false END AS b,
         CASE WHEN regexp_full_match(v, '[1-9][0-9]{3}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(v AS DATE)
              WHEN regexp_full_match(v, '[0-9]{2}/[0-9]{2}/[1-9][0-9]{3}') THEN TRY_CAST(v[7:10] || '-' || v[1:2] || '-' || v[4:5] AS DATE)
              WHEN regexp_full_match(v, '[1-9][0-9]{7}') THEN TRY_CAST(v[1:4] || '-' || v[5:6] || '-' || v[7:8] AS DATE) END AS d,
         CASE WHEN regexp_full_match(v, '0|-?[1-9][0-9]{0,17}') THEN CAST(v AS BIGINT) END AS n
  FROM claims
), types AS (
  SELECT attribute, CASE WHEN count(b) = count(*) THEN 'boolean' WHEN count(d) = count(*) THEN 'date'
                         WHEN count(n) = count(*) THEN 'bigint' ELSE 'string' END AS type
  FROM read_ GROUP BY attribute
)
SELECT r.email, r.attribute, any_value(t.type) AS type,
       CASE any_value(t.type) WHEN 'boolean' THEN CAST(max(b) AS VARCHAR) WHEN 'date' THEN CAST(max(d) AS VARCHAR)
                              WHEN 'bigint' THEN CAST(max(n) AS VARCHAR) ELSE max(v) END AS value
FROM read_ r JOIN types t ON t.attribute = r.attribute GROUP BY r.email, r.attribute
