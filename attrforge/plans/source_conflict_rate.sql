-- Per source: distinct claims, claims differing from the family golden value, and their share.
{family_rows}
, r AS (
  SELECT trim(lower(email), ' ') AS key, attribute, entry, sourceid FROM family
  WHERE email IS NOT NULL AND entry IS NOT NULL
), g AS (SELECT key, attribute, max(entry) AS golden FROM r GROUP BY key, attribute),
c AS (SELECT DISTINCT key, attribute, entry, sourceid FROM r WHERE sourceid IS NOT NULL)
SELECT c.sourceid, count(*) AS claims, count(*) FILTER (WHERE c.entry <> g.golden) AS disagreeing,
       count(*) FILTER (WHERE c.entry <> g.golden) / count(*) AS disagreement
FROM c JOIN g ON c.key = g.key AND c.attribute = g.attribute
GROUP BY c.sourceid
