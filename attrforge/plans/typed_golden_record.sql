-- Greatest age and income by number over entries of 1 to 9 ASCII digits.
WITH n AS (
  SELECT trim(lower(email), ' ') AS email, 'age' AS attribute, CAST(trim(entry, ' ') AS BIGINT) AS n
  FROM field_age WHERE regexp_full_match(trim(entry, ' '), '[0-9]{1,9}')
  UNION ALL
  SELECT trim(lower(email), ' '), 'net_income', CAST(trim(entry, ' ') AS BIGINT)
  FROM field_netincome WHERE regexp_full_match(trim(entry, ' '), '[0-9]{1,9}')
)
SELECT email, CAST(max(n) FILTER (WHERE attribute = 'age') AS INTEGER) AS age,
       max(n) FILTER (WHERE attribute = 'net_income') AS net_income
FROM n WHERE email IS NOT NULL GROUP BY email
