-- Shared prefix: coded cleaned rows with one key normalizer, keeping the source.
WITH rows_ AS (
  SELECT trim(lower(email), ' ') AS email, 'net_income' AS attribute, entry AS value, sourceid
  FROM field_netincome WHERE entry <> 'NULL'
  UNION ALL
  SELECT trim(lower(email), ' '), 'ethnicity', lower(entry), sourceid
  FROM field_ethnicity WHERE NOT starts_with(entry, 'value')
  UNION ALL
  SELECT trim(lower(email), ' '), 'age', lpad(trim(lower(lpad(entry, 3, '0')), ' '), 3, '0'), sourceid
  FROM field_age WHERE NOT starts_with(entry, 'value')
  UNION ALL
  SELECT trim(lower(email), ' '), 'gender', lower(entry), sourceid
  FROM field_gender WHERE lower(entry) IN ('m', 'f')
)
