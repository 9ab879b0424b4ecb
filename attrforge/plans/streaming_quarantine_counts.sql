-- Rejected lines and the files holding them per delivery source and reason.
{parsed_delivery_lines}
SELECT delivery_sourceid AS sourceid, reason, count(*) AS lines, count(DISTINCT file_name) AS files
FROM counted WHERE reason IS NOT NULL GROUP BY delivery_sourceid, reason
