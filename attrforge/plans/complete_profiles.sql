-- Golden rows with all four attributes filled.
{golden_rows}
SELECT * FROM golden
WHERE net_income IS NOT NULL AND ethnicity IS NOT NULL AND age IS NOT NULL AND gender IS NOT NULL
