-- Staged gender: entries that are exactly m, f or u once lower-cased; key and value lower-cased and space-trimmed.
SELECT trim(lower(email), ' ') AS email, trim(lower(entry), ' ') AS entry
FROM field_gender
WHERE lower(entry) IN ('m', 'f', 'u')
