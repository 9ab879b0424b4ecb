-- People by profile; rare profiles give up income, age, ethnicity and gender in turn.
{normalized_cleaned_rows}
, people AS (
  SELECT max(value) FILTER (WHERE attribute = 'net_income') AS i, max(value) FILTER (WHERE attribute = 'age') AS a,
         max(value) FILTER (WHERE attribute = 'ethnicity') AS e, max(value) FILTER (WHERE attribute = 'gender') AS g
  FROM rows_ WHERE email <> 'noemail@none.invalid' GROUP BY email
), no_income AS (SELECT CASE WHEN count(*) OVER (PARTITION BY i, a, e, g) >= 10 THEN i END AS i, a, e, g FROM people
), no_age AS (SELECT i, CASE WHEN count(*) OVER (PARTITION BY i, a, e, g) >= 10 THEN a END AS a, e, g FROM no_income
), no_ethnicity AS (SELECT i, a, CASE WHEN count(*) OVER (PARTITION BY i, a, e, g) >= 10 THEN e END AS e, g FROM no_age
), no_gender AS (SELECT i, a, e, CASE WHEN count(*) OVER (PARTITION BY i, a, e, g) >= 10 THEN g END AS g FROM no_ethnicity)
SELECT i AS net_income, e AS ethnicity, a AS age, g AS gender, count(*) AS people FROM no_gender GROUP BY ALL
