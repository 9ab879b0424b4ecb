-- Publishable column name per attribute name, flagging names whose result collides.
WITH n AS (
  SELECT DISTINCT attribute FROM (
    SELECT attribute FROM field_observations
    UNION ALL SELECT unnest(['age', 'gender', 'netincome', 'ethnicity', 'firstname'])
  )
), m AS (
  SELECT attribute, substr(regexp_replace(lower(attribute), '[^a-z0-9_]', '_', 'g'), 1, 128) AS column_name FROM n
)
SELECT attribute, column_name, count(*) OVER (PARTITION BY column_name) > 1 AS collides FROM m
