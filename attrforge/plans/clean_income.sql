-- Cleaned net income pairs from the staged rows.
SELECT DISTINCT lower(email) AS email, entry AS net_income
FROM field_netincome
WHERE entry <> 'NULL'
