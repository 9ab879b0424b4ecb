-- The raw ethnicity observations as (email, entry), every row kept.
SELECT email, entry FROM field_ethnicity
