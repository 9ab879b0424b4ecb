-- Staged age: entries not starting with 'value'; key lower-cased; entry padded or cut to three characters.
SELECT lower(email) AS email, lpad(entry, 3, '0') AS entry
FROM field_age
WHERE NOT starts_with(entry, 'value')
