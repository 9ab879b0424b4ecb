-- The age rows without the all-NULL column.
SELECT email, entry, sourceid FROM field_age
