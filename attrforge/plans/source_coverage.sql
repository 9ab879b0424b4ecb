-- Per source and attribute: rows, distinct normalized keys, NULL keys and sentinel values.
{family_rows}
SELECT sourceid, attribute, count(*) AS rows,
       count(DISTINCT trim(lower(email), ' ')) AS distinct_keys,
       count(*) FILTER (WHERE email IS NULL) AS null_keys,
       count(*) FILTER (WHERE entry IS NULL OR lower(trim(entry, ' ')) IN ('', 'null', 'value', 'n/a', 'unknown')
                        OR starts_with(lower(trim(entry, ' ')), 'value_')) AS sentinel_values
FROM family GROUP BY sourceid, attribute
