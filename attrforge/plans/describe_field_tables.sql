-- Column metadata of the family tables: one row per column, 1-based position, Spark type names.
SELECT table_name, CAST(ordinal_position AS INTEGER) AS position, column_name,
       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(data_type) END AS data_type
FROM information_schema.columns
WHERE table_name IN ('field_age', 'field_gender', 'field_netincome', 'field_ethnicity', 'field_firstname', 'field_observations')
