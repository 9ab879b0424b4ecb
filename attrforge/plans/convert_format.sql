-- The first-name rows read back after a format round trip: unchanged.
SELECT email, entry, sourceid FROM field_firstname
