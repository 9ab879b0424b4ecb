-- Repeated rows per stored family table: rows, distinct rows, repeated groups, excess copies.
SELECT table_name, CAST(rows AS BIGINT) AS rows, distinct_rows, duplicate_groups, CAST(excess_rows AS BIGINT) AS excess_rows FROM (
  SELECT 'field_age' AS table_name, sum(n) AS rows, count(*) AS distinct_rows,
         count(*) FILTER (WHERE n > 1) AS duplicate_groups, sum(n) - count(*) AS excess_rows
  FROM (SELECT email, entry, sourceid, count(*) AS n FROM field_age GROUP BY email, entry, sourceid)
  UNION ALL
  SELECT 'field_gender' AS table_name, sum(n) AS rows, count(*) AS distinct_rows,
         count(*) FILTER (WHERE n > 1) AS duplicate_groups, sum(n) - count(*) AS excess_rows
  FROM (SELECT email, entry, sourceid, count(*) AS n FROM field_gender GROUP BY email, entry, sourceid)
  UNION ALL
  SELECT 'field_netincome' AS table_name, sum(n) AS rows, count(*) AS distinct_rows,
         count(*) FILTER (WHERE n > 1) AS duplicate_groups, sum(n) - count(*) AS excess_rows
  FROM (SELECT email, entry, sourceid, count(*) AS n FROM field_netincome GROUP BY email, entry, sourceid)
  UNION ALL
  SELECT 'field_ethnicity' AS table_name, sum(n) AS rows, count(*) AS distinct_rows,
         count(*) FILTER (WHERE n > 1) AS duplicate_groups, sum(n) - count(*) AS excess_rows
  FROM (SELECT email, entry, sourceid, count(*) AS n FROM field_ethnicity GROUP BY email, entry, sourceid)
  UNION ALL
  SELECT 'field_firstname' AS table_name, sum(n) AS rows, count(*) AS distinct_rows,
         count(*) FILTER (WHERE n > 1) AS duplicate_groups, sum(n) - count(*) AS excess_rows
  FROM (SELECT email, entry, sourceid, count(*) AS n FROM field_firstname GROUP BY email, entry, sourceid)
  UNION ALL
  SELECT 'field_observations' AS table_name, sum(n) AS rows, count(*) AS distinct_rows,
         count(*) FILTER (WHERE n > 1) AS duplicate_groups, sum(n) - count(*) AS excess_rows
  FROM (SELECT email, attribute, entry, sourceid, count(*) AS n FROM field_observations GROUP BY email, attribute, entry, sourceid)
)
