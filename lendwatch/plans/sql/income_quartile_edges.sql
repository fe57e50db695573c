-- Exact income edges over one row per loan and the rule they select.
WITH g AS (SELECT DISTINCT loan_id, CASE WHEN annual_income > 0 THEN annual_income END AS g FROM loan_book),
e AS (SELECT quantile_cont(g, [0, 0.25, 0.5, 0.75, 1]) AS edges FROM g)
SELECT CAST(q AS DOUBLE) AS q, edges[i] AS edge,
       CASE WHEN len(list_distinct(edges)) = 5 THEN 'quartile' ELSE 'fixed' END AS rule
FROM e, (VALUES (1, 0.0), (2, 0.25), (3, 0.5), (4, 0.75), (5, 1.0)) AS t(i, q)
