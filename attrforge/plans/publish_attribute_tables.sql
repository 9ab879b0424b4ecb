-- The table published for each attribute, and how many distinct pairs of key and entry it holds.
{family_rows}
, named AS (
  SELECT attribute, substr(regexp_replace(lower('new_' || attribute), '[^a-z0-9_]', '_', 'g'), 1, 255) AS table_name
  FROM (SELECT attribute FROM family UNION SELECT unnest(['age', 'gender', 'netincome', 'ethnicity', 'firstname']))
), pairs AS (
  SELECT attribute, count(*) AS rows
  FROM (SELECT DISTINCT attribute, trim(lower(email), ' ') AS email, entry FROM family WHERE entry IS NOT NULL) GROUP BY attribute
), told AS (SELECT *, count(*) OVER (PARTITION BY table_name) = 1 AS published FROM named)
SELECT t.attribute, t.table_name, t.published, CASE WHEN t.published THEN coalesce(p.rows, 0) END AS rows
FROM told t LEFT JOIN pairs p ON p.attribute = t.attribute
