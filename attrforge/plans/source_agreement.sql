-- Per coded attribute and source pair: shared keys and keys whose value sets meet.
WITH coded AS (
  SELECT 'age' AS attribute, email, entry, sourceid FROM field_age
  UNION ALL SELECT 'gender', email, entry, sourceid FROM field_gender
  UNION ALL SELECT 'netincome', email, entry, sourceid FROM field_netincome
  UNION ALL SELECT 'ethnicity', email, entry, sourceid FROM field_ethnicity
  UNION ALL SELECT 'firstname', email, entry, sourceid FROM field_firstname
), c AS (
  SELECT DISTINCT attribute, trim(lower(email), ' ') AS key, sourceid, lower(trim(entry, ' ')) AS value
  FROM coded WHERE email IS NOT NULL AND sourceid IS NOT NULL AND entry IS NOT NULL AND trim(entry, ' ') <> ''
), k AS (SELECT DISTINCT attribute, key, sourceid FROM c),
shared AS (
  SELECT a.attribute, a.sourceid AS source_a, b.sourceid AS source_b, count(*) AS shared_keys
  FROM k a JOIN k b ON a.attribute = b.attribute AND a.key = b.key AND a.sourceid < b.sourceid GROUP BY 1, 2, 3
), agree AS (
  SELECT attribute, source_a, source_b, count(*) AS agreeing_keys FROM (
    SELECT DISTINCT a.attribute, a.key, a.sourceid AS source_a, b.sourceid AS source_b
    FROM c a JOIN c b ON a.attribute = b.attribute AND a.key = b.key AND a.value = b.value AND a.sourceid < b.sourceid
  ) GROUP BY 1, 2, 3
)
SELECT s.attribute, s.source_a, s.source_b, s.shared_keys, coalesce(g.agreeing_keys, 0) AS agreeing_keys,
       coalesce(g.agreeing_keys, 0) / s.shared_keys AS agreement
FROM shared s LEFT JOIN agree g USING (attribute, source_a, source_b)
