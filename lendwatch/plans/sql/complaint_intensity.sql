-- Product-month counts with each product's share of its month.
WITH bp AS (
    SELECT CAST(date_trunc('month', d) AS DATE) AS month_start, product, count(complaint_id) AS complaints_count
    FROM (SELECT CASE WHEN date_received IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL WHEN regexp_matches(date_received, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(date_received, '%Y-%m-%d') AS DATE) WHEN regexp_matches(date_received, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN CAST(try_strptime(date_received, '%m/%d/%Y') AS DATE) END AS d, CASE WHEN product IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE product END AS product, complaint_id FROM complaint_log)
    WHERE d IS NOT NULL AND product IS NOT NULL GROUP BY 1, 2
)
SELECT *, CAST(complaints_count AS DOUBLE) / nullif(sum(complaints_count) OVER (PARTITION BY month_start), 0) AS month_share FROM bp
