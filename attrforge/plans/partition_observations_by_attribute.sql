-- The family rows stored partitioned by attribute and read back: every row, unchanged.
{family_rows}
SELECT attribute, email, entry, sourceid FROM family
