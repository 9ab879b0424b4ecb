-- The table grown one attribute at a time: in the end, per normalized key, a map of attribute to greatest entry.
{family_rows}
, best AS (
  SELECT trim(lower(email), ' ') AS email, attribute, max(entry) AS value
  FROM family WHERE entry IS NOT NULL GROUP BY 1, 2
)
SELECT email,
       CASE WHEN email IS NULL THEN MAP {}::MAP(VARCHAR, VARCHAR)
            ELSE map_from_entries(list(struct_pack(k := attribute, v := value) ORDER BY attribute)) END AS attributes
FROM best GROUP BY email
