-- Keys that are no address, and the only address with the same characters apart from @ and blanks.
{family_rows}
, keys AS (
  SELECT trim(lower(email), ' ') AS email, count(*) AS rows FROM family WHERE email IS NOT NULL GROUP BY 1
), told AS (
  SELECT email, rows, regexp_replace(email, '[@ \t\x{00A0}]', '', 'g') AS letters,
         regexp_full_match(email, '[^@ \t\x{00A0}]+@[^@ \t\x{00A0}]+') AS sound
  FROM keys
), sound AS (SELECT letters, min(email) AS repaired FROM told WHERE sound GROUP BY letters HAVING count(*) = 1)
SELECT t.email, s.repaired, t.rows FROM told t LEFT JOIN sound s ON s.letters = t.letters WHERE NOT t.sound
