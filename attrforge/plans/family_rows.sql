-- Shared prefix: the attribute family as one long table, each narrow table tagged by its name.
WITH family AS (
  SELECT 'age' AS attribute, email, entry, sourceid FROM field_age
  UNION ALL SELECT 'gender', email, entry, sourceid FROM field_gender
  UNION ALL SELECT 'netincome', email, entry, sourceid FROM field_netincome
  UNION ALL SELECT 'ethnicity', email, entry, sourceid FROM field_ethnicity
  UNION ALL SELECT 'firstname', email, entry, sourceid FROM field_firstname
  UNION ALL SELECT attribute, email, entry, sourceid FROM field_observations
)
