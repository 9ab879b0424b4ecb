-- The 1,000 golden rows with the smallest keys, NULL first.
{golden_rows}
SELECT * FROM golden ORDER BY email ASC NULLS FIRST LIMIT 1000
