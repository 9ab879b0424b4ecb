-- Winner per normalized key and coded attribute, with candidates, winning sources and rows.
{normalized_cleaned_rows}
, w AS (
  SELECT email, attribute, max(value) AS value, count(DISTINCT value) AS candidates
  FROM rows_ WHERE email IS NOT NULL AND value IS NOT NULL GROUP BY email, attribute
)
SELECT w.email, w.attribute, w.value, w.candidates,
       coalesce(list_sort(list_distinct(list(r.sourceid) FILTER (WHERE r.sourceid IS NOT NULL))), []::BIGINT[]) AS sources,
       count(*) AS observations
FROM w JOIN rows_ r ON r.email = w.email AND r.attribute = w.attribute AND r.value = w.value
GROUP BY w.email, w.attribute, w.value, w.candidates
