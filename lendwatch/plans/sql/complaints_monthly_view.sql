-- Monthly complaint counts with change and growth over the previous month present.
WITH c AS (SELECT CASE
        WHEN date_received IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL
        WHEN regexp_matches(date_received, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(date_received, '%Y-%m-%d') AS DATE)
        WHEN regexp_matches(date_received, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN CAST(try_strptime(date_received, '%m/%d/%Y') AS DATE)
    END AS d, complaint_id FROM complaint_log),
monthly AS (
    SELECT CAST(date_trunc('month', d) AS DATE) AS month_start, count(complaint_id) AS complaints_count
    FROM c WHERE d IS NOT NULL GROUP BY 1
),
lagged AS (SELECT *, lag(complaints_count) OVER (ORDER BY month_start) AS prev FROM monthly)
SELECT month_start, complaints_count, complaints_count - prev AS mom_change,
       CASE WHEN prev IS NULL OR prev = 0 THEN NULL
            ELSE CAST(round(CAST(complaints_count - prev AS DECIMAL(20, 0)) / CAST(prev AS DECIMAL(20, 0)), 4) AS DOUBLE)
       END AS mom_growth_rate
FROM lagged
