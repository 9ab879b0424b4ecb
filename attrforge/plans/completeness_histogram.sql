-- Golden rows by number of filled attributes, with their share.
{golden_rows}
, c AS (
  SELECT CAST((net_income IS NOT NULL)::INT + (ethnicity IS NOT NULL)::INT + (age IS NOT NULL)::INT
              + (gender IS NOT NULL)::INT AS INTEGER) AS filled
  FROM golden
)
SELECT filled, count(*) AS keys, count(*) / (SELECT count(*) FROM c) AS share FROM c GROUP BY filled
