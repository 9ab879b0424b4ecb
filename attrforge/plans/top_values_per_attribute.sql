-- Ten most frequent non-NULL entries per attribute, ties by value ascending.
{family_rows}
, c AS (SELECT attribute, entry AS value, count(*) AS occurrences FROM family WHERE entry IS NOT NULL GROUP BY 1, 2)
SELECT attribute, CAST(rank AS INTEGER) AS rank, value, occurrences FROM (
  SELECT *, row_number() OVER (PARTITION BY attribute ORDER BY occurrences DESC, value ASC) AS rank FROM c
) WHERE rank <= 10
