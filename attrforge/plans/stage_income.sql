-- Staged net income: entries other than the text NULL; key lower-cased; entry unchanged.
SELECT lower(email) AS email, entry
FROM field_netincome
WHERE entry <> 'NULL'
