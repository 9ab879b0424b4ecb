-- Every family row with the first failing check as its reason (NULL when accepted).
{family_rows}
SELECT attribute, email, entry, sourceid,
  CASE WHEN email IS NULL THEN 'null_key'
       WHEN trim(lower(email), ' ') = 'email' THEN 'header'
       WHEN regexp_matches(trim(lower(email), ' '), '[\s\x{00A0}]')
            OR NOT regexp_matches(trim(lower(email), ' '), '^[^@]+@[^@]+\.[^@]+$') THEN 'bad_key'
       WHEN entry IS NULL THEN 'null_value'
       WHEN sourceid IS NULL THEN 'null_source' END AS reason
FROM family
