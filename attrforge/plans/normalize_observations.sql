-- Family rows with a key and an entry: key trim(lower(email)), entry space-trimmed.
{family_rows}
SELECT attribute, trim(lower(email), ' ') AS email, trim(entry, ' ') AS entry, sourceid
FROM family WHERE email IS NOT NULL AND entry IS NOT NULL
