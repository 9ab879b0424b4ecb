-- One row per golden key and filled attribute.
{golden_rows}
SELECT email, attribute, value FROM (
  SELECT email, 'net_income' AS attribute, net_income AS value FROM golden
  UNION ALL SELECT email, 'ethnicity', ethnicity FROM golden
  UNION ALL SELECT email, 'age', age FROM golden
  UNION ALL SELECT email, 'gender', gender FROM golden
) WHERE value IS NOT NULL
