-- Normalized keys and attributes with two or more distinct values.
{normalized_claims}
SELECT email, attribute, count(DISTINCT value) AS value_count, list_sort(list(DISTINCT value)) AS candidate_values
FROM claims GROUP BY email, attribute HAVING count(DISTINCT value) >= 2
