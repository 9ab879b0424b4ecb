-- Cleaned ethnicity pairs from the staged rows.
SELECT DISTINCT lower(email) AS email, lower(entry) AS ethnicity
FROM field_ethnicity
WHERE NOT starts_with(entry, 'value')
