-- Support is counted at the start of every range and just behind its end, a thousandth above it.
WITH texts AS (
  SELECT trim(lower(email), ' ') AS email, sourceid, trim(entry, ' ') AS t FROM field_netincome
  WHERE email IS NOT NULL AND sourceid IS NOT NULL
), sides AS (
  SELECT email, sourceid, t, split_part(rtrim(t, '+'), '-', 1) AS a,
         CASE WHEN t LIKE '%-%' THEN split_part(t, '-', 2) ELSE rtrim(t, '+') END AS b
  FROM texts
  WHERE regexp_full_match(t, replace('N(\+|-N)?', 'N', '\$?([0-9]{1,12}|[0-9]{1,3}(,[0-9]{3}){1,3})(\.[0-9]{1,2})?[Kk]?'))
), ranges AS (
  SELECT DISTINCT email, sourceid,
         regexp_replace(a, '[$,Kk]', '', 'g')::DECIMAL(20,3) * CASE WHEN lower(a) LIKE '%k' THEN 1000 ELSE 1 END AS low,
         CASE WHEN t LIKE '%+' THEN 1e16::DECIMAL(20,3)
              ELSE regexp_replace(b, '[$,Kk]', '', 'g')::DECIMAL(20,3) * CASE WHEN lower(b) LIKE '%k' THEN 1000 ELSE 1 END END AS high
  FROM sides
), good AS (SELECT * FROM ranges WHERE low <= high
), places AS (SELECT email, low AS at, true AS opens FROM good UNION SELECT email, high + 0.001, false FROM good
), counted AS (
  SELECT p.email, p.at, p.opens, count(DISTINCT g.sourceid) FILTER (WHERE p.at BETWEEN g.low AND g.high) AS support,
         count(DISTINCT g.sourceid) AS sources
  FROM places p JOIN good g USING (email) GROUP BY ALL
), best AS (SELECT email, max(support) AS most, any_value(sources) AS sources FROM counted GROUP BY email
), top AS (
  SELECT email, most, best.sources, max(c.at) AS inside FROM best JOIN counted c USING (email)
  WHERE c.opens AND c.support = most GROUP BY ALL
), edges AS (
  SELECT email, most, top.sources, coalesce(max(c.at) FILTER (WHERE c.at < inside AND c.support < most), -1) AS below,
         min(c.at) FILTER (WHERE c.at > inside AND c.support < most) AS above
  FROM top JOIN counted c USING (email) GROUP BY ALL
)
SELECT email, min(c.at)::DECIMAL(18,2) AS low, CASE WHEN above < 1e16 THEN (above - 0.001)::DECIMAL(18,2) END AS high,
       most AS support, edges.sources
FROM edges JOIN counted c USING (email) WHERE c.at > below AND c.at < above GROUP BY email, above, most, edges.sources
