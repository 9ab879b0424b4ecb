-- Golden record by joins: the spine, left-joined to the greatest cleaned value of each attribute.
{coded_cleaned_pairs}
SELECT s.email, i.v AS net_income, e.v AS ethnicity, a.v AS age, g.v AS gender
FROM spine s
LEFT JOIN (SELECT email, max(v) AS v FROM inc GROUP BY email) i ON s.email = i.email
LEFT JOIN (SELECT email, max(v) AS v FROM eth GROUP BY email) e ON s.email = e.email
LEFT JOIN (SELECT email, max(v) AS v FROM age GROUP BY email) a ON s.email = a.email
LEFT JOIN (SELECT email, max(v) AS v FROM gen GROUP BY email) g ON s.email = g.email
