-- Gender initial and first name observations sharing key and source 1419, repeats kept.
SELECT a.email, b.entry AS first_name, upper(substr(a.entry, 1, 1)) AS gender
FROM field_gender a JOIN field_firstname b ON a.email = b.email AND a.sourceid = b.sourceid
WHERE a.sourceid = 1419
