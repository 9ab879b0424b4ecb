-- Normalized keys spelled in two or more stored ways.
{family_rows}
, s AS (
  SELECT regexp_replace(lower(email), '^[ \t\x{00A0}]+|[ \t\x{00A0}]+$', '', 'g') AS key, email, count(*) AS n
  FROM family WHERE email IS NOT NULL GROUP BY email
)
SELECT key AS email, count(*) AS spellings, sum(n)::BIGINT AS rows, list_sort(list(email)) AS variants
FROM s GROUP BY key HAVING count(*) >= 2
