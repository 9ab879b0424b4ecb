-- Every non-header, non-blank delivered line with its parsed fields or rejection reason.
{parsed_delivery_lines}
SELECT delivery_id, line_no, attribute, email, entry, sourceid, reason FROM parsed
