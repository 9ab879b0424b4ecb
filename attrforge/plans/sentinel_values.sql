-- Placeholder spellings per attribute, exactly as stored, with their row counts.
{family_rows}
SELECT attribute, entry AS spelling, count(*) AS occurrences FROM family
WHERE entry IS NULL OR lower(trim(entry, ' ')) IN ('', 'null', 'value', 'n/a', 'unknown')
   OR starts_with(lower(trim(entry, ' ')), 'value_')
GROUP BY attribute, entry
