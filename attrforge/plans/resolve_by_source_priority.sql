-- Value from the best-ranked source (1419, 1417, 1418, then others by id, NULL last).
{normalized_claims}
, r AS (
  SELECT *, CASE WHEN sourceid = 1419 THEN 0 WHEN sourceid = 1417 THEN 1 WHEN sourceid = 1418 THEN 2
                 WHEN sourceid IS NULL THEN 9223372036854775807 ELSE 3 END AS tier,
            coalesce(sourceid, 0) AS sid
  FROM claims
), b AS (
  SELECT email, attribute, min(tier) AS tier FROM r GROUP BY 1, 2
), b2 AS (
  SELECT r.email, r.attribute, r.tier, min(r.sid) AS sid FROM r JOIN b USING (email, attribute, tier) GROUP BY 1, 2, 3
)
SELECT r.email, r.attribute, max(r.value) AS value, any_value(r.sourceid) AS sourceid
FROM r JOIN b2 USING (email, attribute, tier, sid)
GROUP BY r.email, r.attribute
