-- Majority gender of each name's training keys, for keys with a name but no golden gender.
{normalized_cleaned_rows}
, golden AS (
  SELECT email, max(value) FILTER (WHERE attribute = 'gender') AS gender FROM rows_ WHERE email IS NOT NULL GROUP BY email
), known AS (SELECT email, gender FROM golden WHERE gender IN ('m', 'f')),
names AS (
  SELECT trim(lower(email), ' ') AS email, max(lower(trim(entry, ' '))) AS first_name FROM field_firstname
  WHERE email IS NOT NULL AND entry IS NOT NULL AND lower(trim(entry, ' ')) <> '' GROUP BY 1
), model AS (
  SELECT n.first_name, count(*) FILTER (WHERE k.gender = 'm') AS m, count(*) FILTER (WHERE k.gender = 'f') AS f
  FROM names n JOIN known k USING (email) GROUP BY n.first_name
)
SELECT n.email, n.first_name, CASE WHEN m > f THEN 'm' ELSE 'f' END AS predicted_gender,
       greatest(m, f) / (m + f) AS probability, m + f AS support
FROM names n JOIN model USING (first_name)
WHERE m <> f AND n.email NOT IN (SELECT email FROM known)
