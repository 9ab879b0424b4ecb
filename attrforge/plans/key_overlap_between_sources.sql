-- Per pair of sources: distinct normalized keys of each, shared keys and Jaccard.
{family_rows}
, ks AS (
  SELECT DISTINCT trim(lower(email), ' ') AS key, sourceid FROM family
  WHERE email IS NOT NULL AND sourceid IS NOT NULL
), n AS (SELECT sourceid, count(*) AS keys FROM ks GROUP BY sourceid),
sh AS (
  SELECT a.sourceid AS source_a, b.sourceid AS source_b, count(*) AS shared
  FROM ks a JOIN ks b ON a.key = b.key AND a.sourceid < b.sourceid GROUP BY 1, 2
)
SELECT a.sourceid AS source_a, b.sourceid AS source_b, a.keys AS keys_a, b.keys AS keys_b,
       coalesce(sh.shared, 0) AS shared,
       coalesce(sh.shared, 0) / (a.keys + b.keys - coalesce(sh.shared, 0)) AS jaccard
FROM n a JOIN n b ON a.sourceid < b.sourceid
LEFT JOIN sh ON sh.source_a = a.sourceid AND sh.source_b = b.sourceid
