-- Value of the most recently received valid row per normalized key and attribute.
{parsed_delivery_lines}
, c AS (
  SELECT trim(lower(email), ' ') AS email, attribute, trim(entry, ' ') AS value, received_at, delivery_id, line_no
  FROM parsed WHERE reason IS NULL AND email IS NOT NULL AND entry IS NOT NULL AND trim(entry, ' ') <> ''
)
SELECT email, attribute, arg_max(value, (received_at, delivery_id, line_no)) AS value,
       CAST(max(received_at) AS TIMESTAMP) AS received_at, arg_max(delivery_id, (received_at, delivery_id, line_no)) AS delivery_id
FROM c GROUP BY email, attribute
