-- Cleaned gender pairs from the plain copy: normalize, recode male/female in both columns, keep m and f.
WITH n AS (
  SELECT trim(lower(email), ' ') AS email, trim(lower(entry), ' ') AS gender FROM field_gender
), r AS (
  SELECT CASE email WHEN 'male' THEN 'm' WHEN 'female' THEN 'f' ELSE email END AS email,
         CASE gender WHEN 'male' THEN 'm' WHEN 'female' THEN 'f' ELSE gender END AS gender
  FROM n
)
SELECT DISTINCT email, gender FROM r WHERE gender IN ('m', 'f')
