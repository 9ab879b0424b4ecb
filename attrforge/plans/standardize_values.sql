-- Entries that differ from the most frequent tidy spelling of their value.
{family_rows}
, entries AS (
  SELECT attribute, entry, count(*) AS rows,
         trim(regexp_replace(entry, '[ \t\x{00A0}]+', ' ', 'g'), ' ') AS tidy
  FROM family WHERE entry IS NOT NULL GROUP BY attribute, entry
), spellings AS (
  SELECT attribute, tidy, sum(rows) AS rows FROM entries GROUP BY attribute, tidy
), standards AS (
  SELECT attribute, lower(tidy) AS value, arg_min(tidy, (-rows, tidy)) AS standard FROM spellings GROUP BY 1, 2
)
SELECT e.attribute, e.entry, s.standard, e.rows
FROM entries e JOIN standards s ON s.attribute = e.attribute AND s.value = lower(e.tidy) WHERE e.entry <> s.standard
