-- Files delivered more than once, their first delivery, and whether every copy equals the first.
WITH r AS (
  SELECT file_name, count(*) AS deliveries, arg_min(delivery_id, (received_at, delivery_id)) AS first_delivery_id,
         min(received_at) AS first_received_at, max(received_at) AS last_received_at
  FROM deliveries GROUP BY file_name HAVING count(*) >= 2
), copies AS (
  SELECT r.file_name, d.delivery_id, r.first_delivery_id FROM r JOIN deliveries d USING (file_name)
), same AS (
  SELECT c.file_name, c.delivery_id,
         (SELECT list(line_no || ':' || line ORDER BY line_no) FROM delivery_lines x WHERE x.delivery_id = c.delivery_id) IS NOT DISTINCT FROM
         (SELECT list(line_no || ':' || line ORDER BY line_no) FROM delivery_lines x WHERE x.delivery_id = c.first_delivery_id) AS eq
  FROM copies c
)
SELECT r.file_name, r.deliveries, r.first_delivery_id,
       CAST(r.first_received_at AS TIMESTAMP) AS first_received_at, CAST(r.last_received_at AS TIMESTAMP) AS last_received_at,
       (SELECT bool_and(eq) FROM same s WHERE s.file_name = r.file_name) AS identical
FROM r
