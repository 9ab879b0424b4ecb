-- One row of whole-table checks over the golden record.
{golden_rows}
SELECT count(*) AS rows, count(DISTINCT email) AS distinct_keys,
       (SELECT count(*) FROM (SELECT email FROM golden GROUP BY email HAVING count(*) > 1)) AS repeated_keys,
       count(*) FILTER (WHERE email IS NULL) AS null_key_rows,
       count(*) FILTER (WHERE net_income IS NOT NULL AND ethnicity IS NOT NULL AND age IS NOT NULL AND gender IS NOT NULL) AS complete_rows,
       count(net_income) AS filled_net_income, count(ethnicity) AS filled_ethnicity,
       count(age) AS filled_age, count(gender) AS filled_gender
FROM golden
