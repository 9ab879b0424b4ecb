-- Shared prefix: family rows plus the valid rows of each file name's earliest delivery, resolved per normalized key.
{parsed_delivery_lines}
, family AS (
  SELECT 'age' AS attribute, email, entry FROM field_age
  UNION ALL SELECT 'gender', email, entry FROM field_gender
  UNION ALL SELECT 'netincome', email, entry FROM field_netincome
  UNION ALL SELECT 'ethnicity', email, entry FROM field_ethnicity
  UNION ALL SELECT 'firstname', email, entry FROM field_firstname
  UNION ALL SELECT attribute, email, entry FROM field_observations
), incoming AS (SELECT attribute, email, entry FROM counted WHERE reason IS NULL),
best_before AS (
  SELECT trim(lower(email), ' ') AS email, attribute, max(entry) AS value FROM family WHERE entry IS NOT NULL GROUP BY 1, 2
), best_after AS (
  SELECT trim(lower(email), ' ') AS email, attribute, max(entry) AS value
  FROM (SELECT * FROM family UNION ALL SELECT * FROM incoming) WHERE entry IS NOT NULL GROUP BY 1, 2
)
