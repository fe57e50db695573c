-- Monthly complaint view with calendar labels.
WITH mo AS (
    SELECT CAST(date_trunc('month', d) AS DATE) AS month_start, count(complaint_id) AS complaints_count
    FROM (SELECT CASE WHEN date_received IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL WHEN regexp_matches(date_received, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(date_received, '%Y-%m-%d') AS DATE) WHEN regexp_matches(date_received, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN CAST(try_strptime(date_received, '%m/%d/%Y') AS DATE) END AS d, complaint_id FROM complaint_log) WHERE d IS NOT NULL GROUP BY 1
),
mv AS (
    SELECT month_start, complaints_count, complaints_count - lag(complaints_count) OVER (ORDER BY month_start) AS mom_change,
           lag(complaints_count) OVER (ORDER BY month_start) AS prev FROM mo
),
view AS (
    SELECT month_start, complaints_count, mom_change,
           CASE WHEN prev IS NULL OR prev = 0 THEN NULL
                ELSE CAST(round(CAST(mom_change AS DECIMAL(20, 0)) / CAST(prev AS DECIMAL(20, 0)), 4) AS DOUBLE) END AS mom_growth_rate
    FROM mv
)
SELECT month_start, CAST(year(month_start) AS INTEGER) AS year, CAST(month(month_start) AS INTEGER) AS month,
       year(month_start) || 'Q' || quarter(month_start) AS quarter, complaints_count, mom_change, mom_growth_rate FROM view
