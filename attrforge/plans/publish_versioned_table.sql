-- The golden record as read through the published name.
{golden_rows}
SELECT * FROM golden
