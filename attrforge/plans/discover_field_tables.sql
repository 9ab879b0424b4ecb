-- Every family row, tagged by attribute, repeats kept.
{family_rows}
SELECT attribute, email, entry, sourceid FROM family
