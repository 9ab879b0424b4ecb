-- Shared prefix: every delivered line cleaned, split and checked.
-- Separator from line 1; header and blank lines skipped; reason NULL for valid lines.
WITH firsts AS (
  SELECT delivery_id,
         regexp_replace(regexp_replace(line, '\r$', ''), '^\x{FEFF}', '') AS first_clean
  FROM delivery_lines WHERE line_no = 1
), meta AS (
  SELECT d.delivery_id, d.attribute, d.file_name, d.sourceid AS delivery_sourceid, d.created_at, d.received_at,
         CASE WHEN contains(coalesce(f.first_clean, ''), ';') AND NOT contains(coalesce(f.first_clean, ''), ',')
              THEN ';' ELSE ',' END AS sep
  FROM deliveries d LEFT JOIN firsts f ON d.delivery_id = f.delivery_id
), cleaned AS (
  SELECT l.delivery_id, l.line_no, m.attribute, m.file_name, m.delivery_sourceid, m.created_at, m.received_at,
         m.sep, l.line,
         CASE WHEN l.line_no = 1 THEN regexp_replace(regexp_replace(l.line, '\r$', ''), '^\x{FEFF}', '')
              ELSE regexp_replace(l.line, '\r$', '') END AS clean
  FROM delivery_lines l JOIN meta m ON l.delivery_id = m.delivery_id
), kept AS (
  SELECT * FROM cleaned
  WHERE clean <> ''
    AND NOT (line_no = 1 AND lower(clean) IN (replace('email,value,sourceid', ',', sep),
                                             replace('email,entry,sourceid', ',', sep)))
), split_ AS (
  SELECT *,
    CASE WHEN NOT contains(clean, '"') THEN true
         WHEN sep = ',' THEN regexp_full_match(clean, '(?:"(?:[^"]|"")*"|[^",][^,]*|)(?:,(?:"(?:[^"]|"")*"|[^",][^,]*|))*')
         ELSE regexp_full_match(clean, '(?:"(?:[^"]|"")*"|[^";][^;]*|)(?:;(?:"(?:[^"]|"")*"|[^";][^;]*|))*') END AS balanced
  FROM kept
), fields_ AS (
  SELECT *,
    CASE WHEN NOT balanced THEN NULL
         WHEN sep = ',' THEN regexp_extract_all(',' || clean, ',("(?:[^"]|"")*"|[^",][^,]*|)', 1)
         ELSE regexp_extract_all(';' || clean, ';("(?:[^"]|"")*"|[^";][^;]*|)', 1) END AS raw_fields
  FROM split_
), unq AS (
  SELECT *, list_transform(raw_fields, lambda x: CASE WHEN starts_with(x, '"')
                                                 THEN replace(substr(x, 2, length(x) - 2), '""', '"') ELSE x END) AS fields
  FROM fields_
), reasoned AS (
  SELECT *,
    CASE WHEN NOT balanced THEN 'unbalanced_quote'
         WHEN len(fields) <> 3 THEN 'field_count'
         WHEN fields[3] <> '' AND (NOT regexp_full_match(fields[3], '-?[0-9]+') OR TRY_CAST(fields[3] AS BIGINT) IS NULL)
              THEN 'bad_sourceid' END AS reason
  FROM unq
), parsed AS (
  SELECT delivery_id, line_no, attribute, file_name, delivery_sourceid, created_at, received_at, line, reason,
         CASE WHEN reason IS NULL THEN nullif(fields[1], '') END AS email,
         CASE WHEN reason IS NULL THEN nullif(fields[2], '') END AS entry,
         CASE WHEN reason IS NULL THEN TRY_CAST(nullif(fields[3], '') AS BIGINT) END AS sourceid
  FROM reasoned
), first_delivery AS (
  SELECT file_name, arg_min(delivery_id, (received_at, delivery_id)) AS delivery_id FROM deliveries GROUP BY file_name
), counted AS (
  SELECT p.* FROM parsed p JOIN first_delivery f ON p.delivery_id = f.delivery_id
)
