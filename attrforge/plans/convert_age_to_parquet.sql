-- The raw age observations as (email, entry), every row kept.
SELECT email, entry FROM field_age
