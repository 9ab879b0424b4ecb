-- Per source: files counted by earliest delivery, late files (over 24 hours), files without a creation time, delay in hours.
WITH firsts AS (
  SELECT file_name, arg_min(delivery_id, (received_at, delivery_id)) AS delivery_id FROM deliveries GROUP BY file_name
), d AS (
  SELECT x.sourceid, (epoch_us(x.received_at) - epoch_us(x.created_at)) / 3600000000.0 AS delay
  FROM deliveries x JOIN firsts f ON x.delivery_id = f.delivery_id
)
SELECT sourceid, count(*) AS files, count(*) FILTER (WHERE delay > 24.0) AS late_files,
       count(*) FILTER (WHERE delay IS NULL) AS unknown_created,
       round(avg(delay), 6) AS mean_delay_hours, max(delay) AS max_delay_hours
FROM d GROUP BY sourceid
