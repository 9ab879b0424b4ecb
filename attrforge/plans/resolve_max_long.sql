-- Greatest raw entry per raw key and attribute (NULL key included).
{family_rows}
SELECT email, attribute, max(entry) AS value FROM family GROUP BY email, attribute
