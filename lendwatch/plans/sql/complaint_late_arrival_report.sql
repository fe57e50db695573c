-- Rows, late rows (published more than 30 days after receipt) and longest delay per month of receipt.
WITH c AS (
    SELECT CASE
        WHEN date_received IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL
        WHEN regexp_matches(date_received, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(date_received, '%Y-%m-%d') AS DATE)
        WHEN regexp_matches(date_received, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN CAST(try_strptime(date_received, '%m/%d/%Y') AS DATE)
    END AS d, CAST(timezone('UTC', published_at) AS DATE) AS pub FROM complaint_log
)
SELECT CAST(date_trunc('month', d) AS DATE) AS month_start, count(*) AS "rows",
       count(*) FILTER (WHERE pub - d > 30) AS late_rows,
       count(*) FILTER (WHERE pub - d > 30) / count(*) AS late_share,
       CAST(max(pub - d) AS INTEGER) AS max_delay_days
FROM c WHERE d IS NOT NULL GROUP BY 1
