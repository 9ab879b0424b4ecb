-- The raw gender observations as (email, entry), every row kept.
SELECT email, entry FROM field_gender
