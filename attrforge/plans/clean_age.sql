-- Cleaned age pairs from the plain copy: normalize both, pad or cut the age to three characters.
SELECT DISTINCT trim(lower(email), ' ') AS email, lpad(trim(lower(entry), ' '), 3, '0') AS age
FROM field_age
