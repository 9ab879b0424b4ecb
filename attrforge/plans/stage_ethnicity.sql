-- Staged ethnicity: entries not starting with 'value'; key and entry lower-cased, untrimmed.
SELECT lower(email) AS email, lower(entry) AS entry
FROM field_ethnicity
WHERE NOT starts_with(entry, 'value')
