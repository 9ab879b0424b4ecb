-- Valid lines of the earliest delivery of each file name.
{parsed_delivery_lines}
SELECT delivery_id, line_no, file_name, attribute, email, entry, sourceid FROM counted WHERE reason IS NULL
