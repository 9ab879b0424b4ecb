-- Per key and attribute, the periods in which consecutive deliveries stated the same value.
{parsed_delivery_lines}
, stated AS (
  SELECT trim(lower(email), ' ') AS email, attribute, received_at, arg_max(trim(entry, ' '), (delivery_id, line_no)) AS value
  FROM parsed WHERE reason IS NULL AND email IS NOT NULL AND entry IS NOT NULL AND trim(entry, ' ') <> '' GROUP BY 1, 2, 3
), begun AS (
  SELECT * FROM stated
  QUALIFY value IS DISTINCT FROM lag(value) OVER (PARTITION BY email, attribute ORDER BY received_at)
)
SELECT email, attribute, value, CAST(received_at AS TIMESTAMP) AS valid_from,
       CAST(lead(received_at) OVER (PARTITION BY email, attribute ORDER BY received_at) AS TIMESTAMP) AS valid_to
FROM begun
