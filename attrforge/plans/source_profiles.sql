-- Per source and raw key: that source's greatest first name, gender and age.
WITH rows_ AS (
  SELECT sourceid, email, 'first_name' AS c, entry FROM field_firstname
  UNION ALL SELECT sourceid, email, 'gender', entry FROM field_gender
  UNION ALL SELECT sourceid, email, 'age', entry FROM field_age
)
SELECT sourceid, email, max(entry) FILTER (WHERE c = 'first_name') AS first_name,
       max(entry) FILTER (WHERE c = 'gender') AS gender, max(entry) FILTER (WHERE c = 'age') AS age
FROM rows_ WHERE email IS NOT NULL AND sourceid IS NOT NULL GROUP BY sourceid, email
