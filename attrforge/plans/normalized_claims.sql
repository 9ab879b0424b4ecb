-- Shared prefix: normalized family claims (key, attribute, value, source) with usable key and value.
{family_rows}
, claims AS (
  SELECT attribute, trim(lower(email), ' ') AS email, trim(entry, ' ') AS value, sourceid FROM family
  WHERE email IS NOT NULL AND entry IS NOT NULL AND trim(entry, ' ') <> ''
)
