-- The gender rows read through the external table: unchanged.
SELECT email, entry, sourceid FROM field_gender
