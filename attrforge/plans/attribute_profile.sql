-- Per attribute: volume, keys, sources, values, missing values, repeats and longest entry.
{family_rows}
, d AS (SELECT attribute, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM family) GROUP BY attribute)
SELECT f.attribute, count(*) AS rows,
       count(DISTINCT email) AS distinct_raw_keys,
       count(DISTINCT trim(lower(email), ' ')) AS distinct_keys,
       count(DISTINCT sourceid) AS sources,
       count(DISTINCT entry) AS distinct_values,
       count(*) FILTER (WHERE entry IS NULL) AS null_entries,
       count(*) FILTER (WHERE entry IS NOT NULL AND (lower(trim(entry, ' ')) IN ('', 'null', 'value', 'n/a', 'unknown')
                        OR starts_with(lower(trim(entry, ' ')), 'value_'))) AS sentinel_entries,
       count(*) - any_value(d.distinct_rows) AS repeated_rows,
       CAST(max(length(entry)) AS INTEGER) AS max_length
FROM family f JOIN d ON f.attribute = d.attribute GROUP BY f.attribute
