-- Shared prefix: the staged-then-cleaned pairs of the four coded attributes.
WITH inc AS (
  SELECT DISTINCT lower(email) AS email, entry AS v FROM field_netincome WHERE entry <> 'NULL'
), eth AS (
  SELECT DISTINCT lower(email) AS email, lower(entry) AS v
  FROM field_ethnicity WHERE NOT starts_with(entry, 'value')
), age AS (
  SELECT DISTINCT trim(lower(email), ' ') AS email,
         lpad(trim(lower(lpad(entry, 3, '0')), ' '), 3, '0') AS v
  FROM field_age WHERE NOT starts_with(entry, 'value')
), gen AS (
  SELECT DISTINCT CASE trim(lower(email), ' ') WHEN 'male' THEN 'm' WHEN 'female' THEN 'f'
                  ELSE trim(lower(email), ' ') END AS email,
         lower(entry) AS v
  FROM field_gender WHERE lower(entry) IN ('m', 'f')
), spine AS (
  SELECT email FROM inc UNION SELECT email FROM eth UNION SELECT email FROM age UNION SELECT email FROM gen
)
