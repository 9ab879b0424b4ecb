-- Distinct first name, gender initial and age agreeing on key and source, any source.
SELECT DISTINCT a.email, b.entry AS first_name, upper(substr(a.entry, 1, 1)) AS gender, c.entry AS age
FROM field_gender a
JOIN field_firstname b ON a.email = b.email AND a.sourceid = b.sourceid
JOIN field_age c ON a.email = c.email AND a.sourceid = c.sourceid
