-- Placeholder share among valid delivered lines per attribute and UTC creation day of the file.
{parsed_delivery_lines}
SELECT attribute, CAST(created_at AS DATE) AS day, count(*) AS lines,
       count(*) FILTER (WHERE entry IS NULL OR lower(trim(entry, ' ')) IN ('', 'null', 'value', 'n/a', 'unknown')
                        OR starts_with(lower(trim(entry, ' ')), 'value_')) AS sentinel_lines,
       count(*) FILTER (WHERE entry IS NULL OR lower(trim(entry, ' ')) IN ('', 'null', 'value', 'n/a', 'unknown')
                        OR starts_with(lower(trim(entry, ' ')), 'value_')) / count(*) AS sentinel_share
FROM counted WHERE reason IS NULL GROUP BY attribute, CAST(created_at AS DATE)
