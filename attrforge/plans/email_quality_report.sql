-- Per stored key spelling: rows and defect flags (padding, upper case, shape).
{family_rows}
SELECT email, count(*) AS rows,
       CASE WHEN email IS NOT NULL THEN regexp_matches(email, '^[ \t\x{00A0}]|[ \t\x{00A0}]$') END AS padded,
       CASE WHEN email IS NOT NULL THEN regexp_matches(email, '\p{Lu}') END AS has_upper,
       CASE WHEN email IS NOT NULL THEN
         NOT regexp_matches(trim(lower(email), ' '), '[\s\x{00A0}]')
         AND regexp_matches(trim(lower(email), ' '), '^[^@]+@[^@]+\.[^@]+$') END AS well_formed
FROM family GROUP BY email
