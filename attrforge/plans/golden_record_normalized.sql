-- Golden record keyed by trim(lower(email)) for every attribute.
{normalized_cleaned_rows}
SELECT email,
       CASE WHEN email IS NOT NULL THEN max(value) FILTER (WHERE attribute = 'net_income') END AS net_income,
       CASE WHEN email IS NOT NULL THEN max(value) FILTER (WHERE attribute = 'ethnicity') END AS ethnicity,
       CASE WHEN email IS NOT NULL THEN max(value) FILTER (WHERE attribute = 'age') END AS age,
       CASE WHEN email IS NOT NULL THEN max(value) FILTER (WHERE attribute = 'gender') END AS gender
FROM rows_
GROUP BY email
