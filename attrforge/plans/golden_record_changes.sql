-- Values that differ after merging deliveries: inserted keys and raised values.
{merged_golden}
SELECT a.email, a.attribute, b.value AS old_value, a.value AS new_value,
       CASE WHEN a.email IN (SELECT email FROM best_before WHERE email IS NOT NULL) THEN 'update' ELSE 'insert' END AS change
FROM best_after a LEFT JOIN best_before b ON a.email = b.email AND a.attribute = b.attribute
WHERE a.email IS NOT NULL AND b.value IS DISTINCT FROM a.value
