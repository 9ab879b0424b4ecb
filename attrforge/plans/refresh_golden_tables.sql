-- Rows and distinct keys of the four cleaned tables, the key table and the golden record.
{coded_cleaned_pairs}
, written AS (
  SELECT 'field_new_netincome' AS table_name, email FROM inc
  UNION ALL SELECT 'field_new_ethnicity', email FROM eth
  UNION ALL SELECT 'field_new_age', email FROM age
  UNION ALL SELECT 'field_new_gender', email FROM gen
  UNION ALL SELECT 'field_emails_unique', email FROM spine
  UNION ALL SELECT 'fields_joined', email FROM spine
)
SELECT table_name, count(*) AS rows, count(DISTINCT email) + CAST(bool_or(email IS NULL) AS BIGINT) AS keys
FROM written GROUP BY table_name
