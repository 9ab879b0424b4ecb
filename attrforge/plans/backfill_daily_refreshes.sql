-- Per day of arrival: counted files and lines, and what they add to all that was known the day before.
{merged_golden}
, days AS (
  SELECT DISTINCT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day FROM deliveries
), files AS (
  SELECT CAST(min(received_at) AT TIME ZONE 'UTC' AS DATE) AS day FROM deliveries GROUP BY file_name
), arrived AS (
  SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day, trim(lower(email), ' ') AS email, attribute, entry, reason FROM counted
), claims AS (
  SELECT DATE '0001-01-01' AS day, email, attribute, value FROM best_before
  UNION ALL
  SELECT day, email, attribute, max(entry) FROM arrived WHERE reason IS NULL AND entry IS NOT NULL GROUP BY 1, 2, 3
), known AS (
  SELECT day, email, max(value) OVER (PARTITION BY email, attribute ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS old,
         value, min(day) OVER (PARTITION BY email) AS first_day
  FROM claims WHERE email IS NOT NULL
)
SELECT day,
       (SELECT count(*) FROM files f WHERE f.day = d.day) AS files,
       (SELECT count(*) FROM arrived a WHERE a.day = d.day AND reason IS NULL) AS accepted_lines,
       (SELECT count(*) FROM arrived a WHERE a.day = d.day AND reason IS NOT NULL) AS rejected_lines,
       (SELECT count(DISTINCT email) FROM known k WHERE k.day = d.day AND first_day = d.day) AS new_keys,
       (SELECT count(*) FROM known k WHERE k.day = d.day AND old IS NULL) AS new_values,
       (SELECT count(*) FROM known k WHERE k.day = d.day AND value > old) AS raised_values
FROM days d
