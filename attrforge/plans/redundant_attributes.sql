-- Per pair of attributes, the keys that have both and how often the two values are equal.
{family_rows}
, best AS (
  SELECT trim(lower(email), ' ') AS email, attribute, max(lower(trim(entry, ' '))) AS value FROM family
  WHERE email IS NOT NULL AND entry IS NOT NULL AND trim(lower(email), ' ') <> 'noemail@none.invalid'
    AND lower(trim(entry, ' ')) NOT IN ('', 'null', 'value', 'n/a', 'unknown') AND NOT starts_with(lower(trim(entry, ' ')), 'value_')
  GROUP BY 1, 2
)
SELECT a.attribute AS attribute_a, b.attribute AS attribute_b, count(*) AS shared_keys,
       count(*) FILTER (WHERE a.value = b.value) AS equal_keys,
       count(*) FILTER (WHERE a.value = b.value) / count(*) AS agreement
FROM best a JOIN best b ON a.email = b.email AND a.attribute < b.attribute GROUP BY 1, 2
