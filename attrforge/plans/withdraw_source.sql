-- Golden values that fall back to another one, or vanish, without the rows of source 1419.
{family_rows}
, before AS (
  SELECT trim(lower(email), ' ') AS email, attribute, max(entry) AS value FROM family WHERE entry IS NOT NULL GROUP BY 1, 2
), after AS (
  SELECT trim(lower(email), ' ') AS email, attribute, max(entry) AS value
  FROM family WHERE entry IS NOT NULL AND sourceid IS DISTINCT FROM 1419 GROUP BY 1, 2
)
SELECT b.email, b.attribute, b.value AS old_value, a.value AS new_value,
       NOT EXISTS (SELECT 1 FROM after x WHERE x.email = b.email) AS key_removed
FROM before b LEFT JOIN after a ON a.email = b.email AND a.attribute = b.attribute
WHERE b.email IS NOT NULL AND a.value IS DISTINCT FROM b.value
