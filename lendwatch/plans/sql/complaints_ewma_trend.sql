-- Exponentially smoothed monthly complaint counts, alpha 0.3, missing months skipped.
WITH RECURSIVE m AS (WITH c AS (SELECT CASE         WHEN date_received IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL         WHEN regexp_matches(date_received, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(date_received, '%Y-%m-%d') AS DATE)         WHEN regexp_matches(date_received, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN CAST(try_strptime(date_received, '%m/%d/%Y') AS DATE)     END AS d, complaint_id FROM complaint_log) SELECT CAST(date_trunc('month', d) AS DATE) AS month_start, count(complaint_id) AS complaints_count FROM c WHERE d IS NOT NULL GROUP BY 1),
o AS (SELECT *, row_number() OVER (ORDER BY month_start) AS i FROM m),
s AS (SELECT i, month_start, complaints_count, CAST(complaints_count AS DOUBLE) AS ewma FROM o WHERE i = 1
      UNION ALL SELECT o.i, o.month_start, o.complaints_count, 0.3 * o.complaints_count + 0.7 * s.ewma FROM o JOIN s ON o.i = s.i + 1)
SELECT month_start, complaints_count, ewma FROM s
