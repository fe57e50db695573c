-- Rows returned by each of the five reporting views.
SELECT 'vw_portfolio_monthly' AS view_name, (SELECT count(*) FROM (
WITH w AS (SELECT min(CAST(date_trunc('month', CASE
            WHEN issue_month IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL
            WHEN regexp_matches(issue_month, '^[A-Za-z]{3}-[0-9]{4}$')
                THEN try_strptime(upper(substr(issue_month, 1, 1)) || lower(substr(issue_month, 2, 2)) || substr(issue_month, 4), '%b-%Y')
            WHEN regexp_matches(issue_month, '^[0-9]{4}-[0-9]{2}$') THEN try_strptime(issue_month, '%Y-%m')
            WHEN regexp_matches(issue_month, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN try_strptime(issue_month, '%Y-%m-%d')
        END) AS DATE)) AS lo, max(CAST(date_trunc('month', CASE
            WHEN issue_month IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL
            WHEN regexp_matches(issue_month, '^[A-Za-z]{3}-[0-9]{4}$')
                THEN try_strptime(upper(substr(issue_month, 1, 1)) || lower(substr(issue_month, 2, 2)) || substr(issue_month, 4), '%b-%Y')
            WHEN regexp_matches(issue_month, '^[0-9]{4}-[0-9]{2}$') THEN try_strptime(issue_month, '%Y-%m')
            WHEN regexp_matches(issue_month, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN try_strptime(issue_month, '%Y-%m-%d')
        END) AS DATE)) AS hi FROM loan_book),
u AS (SELECT CAST(date_trunc('month', CASE WHEN regexp_matches(observation_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(observation_date, '%Y-%m-%d') AS DATE) END) AS DATE) AS m, UNRATE AS v FROM unrate),
c AS (SELECT CAST(date_trunc('month', CASE WHEN regexp_matches(observation_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(observation_date, '%Y-%m-%d') AS DATE) END) AS DATE) AS m, CPALTT01USM657N AS v FROM cpaltt01usm657n),
f AS (SELECT CAST(date_trunc('month', CASE WHEN regexp_matches(observation_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(observation_date, '%Y-%m-%d') AS DATE) END) AS DATE) AS m, DFF AS v FROM dff),
um AS (SELECT m, avg(v) AS v FROM u, w WHERE m BETWEEN lo AND hi GROUP BY m),
cm AS (SELECT m, avg(v) AS v FROM c, w WHERE m BETWEEN lo AND hi GROUP BY m),
fm AS (SELECT m, avg(v) AS v FROM f, w WHERE m BETWEEN lo AND hi GROUP BY m),
macro AS (
    SELECT um.m AS month_start,
           CAST(CAST(um.v AS DECIMAL(6, 3)) AS DOUBLE) AS unemployment_rate,
           CAST(CAST(cm.v AS DECIMAL(10, 4)) AS DOUBLE) AS cpi_proxy,
           CAST(CAST(fm.v AS DECIMAL(6, 3)) AS DOUBLE) AS fed_funds_rate
    FROM um LEFT JOIN cm ON um.m = cm.m LEFT JOIN fm ON um.m = fm.m
),
l AS (
    SELECT DISTINCT loan_id, CAST(date_trunc('month', CASE
            WHEN issue_month IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL
            WHEN regexp_matches(issue_month, '^[A-Za-z]{3}-[0-9]{4}$')
                THEN try_strptime(upper(substr(issue_month, 1, 1)) || lower(substr(issue_month, 2, 2)) || substr(issue_month, 4), '%b-%Y')
            WHEN regexp_matches(issue_month, '^[0-9]{4}-[0-9]{2}$') THEN try_strptime(issue_month, '%Y-%m')
            WHEN regexp_matches(issue_month, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN try_strptime(issue_month, '%Y-%m-%d')
        END) AS DATE) AS month_start,
        CAST(round(CASE WHEN loan_amount > 0 THEN loan_amount END * 100) AS HUGEINT) AS cents,
        CAST(round(CASE WHEN interest_rate BETWEEN 0 AND 100 THEN interest_rate END * 1000) AS HUGEINT) AS rate_milli,
        CASE WHEN upper(trim(CASE WHEN grade IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE grade END, ' ' || chr(9) || chr(13) || chr(10)))
             IN ('D', 'E', 'F', 'G') THEN 1 ELSE 0 END AS hr,
        CASE WHEN num_accounts_120d_past_due > 0 OR num_historical_failed_to_pay > 0
              OR months_since_90d_late < 24 OR months_since_last_delinqu < 24 THEN 1 ELSE 0 END AS br
    FROM loan_book
),
g AS (
    SELECT month_start, count(*) AS n, sum(cents) AS total, sum(CASE WHEN hr = 1 THEN cents ELSE 0 END) AS hr_total,
           bool_or(cents IS NOT NULL) AS any_amount, sum(rate_milli) AS rate_sum, count(rate_milli) AS rate_n,
           sum(br) AS br_sum
    FROM l GROUP BY month_start
)
SELECT g.month_start,
       CAST(year(g.month_start) AS INTEGER) AS year, CAST(month(g.month_start) AS INTEGER) AS month,
       g.n AS loan_count,
       CASE WHEN any_amount THEN CAST(total AS DOUBLE) / 100 END AS total_exposure,
       CAST(hr_total AS DOUBLE) / 100 AS high_risk_exposure,
       CASE WHEN total > 0 THEN CAST((2 * hr_total * 10000 + total) // (2 * total) AS DOUBLE) / 10000 END AS high_risk_exposure_pct,
       CASE WHEN rate_n > 0 THEN CAST((2 * rate_sum + rate_n) // (2 * rate_n) AS DOUBLE) / 1000 END AS avg_interest_rate,
       CAST((2 * br_sum * 10000 + n) // (2 * n) AS DOUBLE) / 10000 AS behavioral_risk_rate,
       macro.unemployment_rate, macro.cpi_proxy, macro.fed_funds_rate
FROM g LEFT JOIN macro ON g.month_start = macro.month_start
)) AS row_count
UNION ALL
SELECT 'vw_risk_by_segment' AS view_name, (SELECT count(*) FROM (
WITH d AS (
    SELECT DISTINCT loan_id, CAST(date_trunc('month', CASE
            WHEN issue_month IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL
            WHEN regexp_matches(issue_month, '^[A-Za-z]{3}-[0-9]{4}$')
                THEN try_strptime(upper(substr(issue_month, 1, 1)) || lower(substr(issue_month, 2, 2)) || substr(issue_month, 4), '%b-%Y')
            WHEN regexp_matches(issue_month, '^[0-9]{4}-[0-9]{2}$') THEN try_strptime(issue_month, '%Y-%m')
            WHEN regexp_matches(issue_month, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN try_strptime(issue_month, '%Y-%m-%d')
        END) AS DATE) AS month_start,
        CASE WHEN annual_income > 0 THEN annual_income END AS g,
        emp_length,
        CASE WHEN homeownership IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE homeownership END AS homeownership,
        CASE WHEN verified_income IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE verified_income END AS verified_income,
        CASE WHEN grade IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE grade END AS grade,
        loan_amount, interest_rate, num_accounts_120d_past_due, num_historical_failed_to_pay,
        months_since_90d_late, months_since_last_delinqu
    FROM loan_book
),
e AS (SELECT quantile_cont(g, [0, 0.25, 0.5, 0.75, 1]) AS q FROM d),
edges AS (
    SELECT CASE WHEN len(list_distinct(q)) = 5 THEN q[2] ELSE 40000 END AS e1,
           CASE WHEN len(list_distinct(q)) = 5 THEN q[3] ELSE 80000 END AS e2,
           CASE WHEN len(list_distinct(q)) = 5 THEN q[4] ELSE 120000 END AS e3
    FROM e
),
l AS (
    SELECT month_start,
        coalesce(CASE WHEN g IS NULL THEN NULL WHEN g <= e1 THEN 'Low' WHEN g <= e2 THEN 'Lower-Mid'
                      WHEN g <= e3 THEN 'Upper-Mid' ELSE 'High' END, 'Unknown') AS income_band,
        coalesce(CASE WHEN emp_length IS NULL THEN NULL WHEN emp_length <= 0 THEN '0 or less'
                      WHEN emp_length <= 2 THEN '1-2' WHEN emp_length <= 5 THEN '3-5'
                      WHEN emp_length <= 10 THEN '6-10' ELSE '10+' END, 'Unknown') AS emp_length_bucket,
        coalesce(homeownership, 'Unknown') AS homeownership,
        coalesce(verified_income, 'Unknown') AS verified_income,
        coalesce(grade, 'Unknown') AS grade,
        CAST(round(CASE WHEN loan_amount > 0 THEN loan_amount END * 100) AS HUGEINT) AS cents,
        CAST(round(CASE WHEN interest_rate BETWEEN 0 AND 100 THEN interest_rate END * 1000) AS HUGEINT) AS rate_milli,
        CASE WHEN upper(trim(grade, ' ' || chr(9) || chr(13) || chr(10))) IN ('D', 'E', 'F', 'G') THEN 1 ELSE 0 END AS hr,
        CASE WHEN num_accounts_120d_past_due > 0 OR num_historical_failed_to_pay > 0
              OR months_since_90d_late < 24 OR months_since_last_delinqu < 24 THEN 1 ELSE 0 END AS br
    FROM d, edges
),
grp AS (
    SELECT month_start, income_band, emp_length_bucket, homeownership, verified_income, grade,
           count(*) AS n, sum(cents) AS total, sum(CASE WHEN hr = 1 THEN cents ELSE 0 END) AS hr_total,
           sum(rate_milli) AS rate_sum, count(rate_milli) AS rate_n, sum(hr) AS hr_n, sum(br) AS br_n
    FROM l GROUP BY ALL
)
SELECT month_start, income_band, emp_length_bucket, homeownership, verified_income, grade, n AS loan_count,
       CAST(total AS DOUBLE) / 100 AS exposure,
       CASE WHEN rate_n > 0 THEN CAST((2 * rate_sum + rate_n) // (2 * rate_n) AS DOUBLE) / 1000 END AS avg_interest_rate,
       CAST((2 * hr_n * 10000 + n) // (2 * n) AS DOUBLE) / 10000 AS high_risk_rate,
       CAST((2 * br_n * 10000 + n) // (2 * n) AS DOUBLE) / 10000 AS behavioral_risk_rate,
       CAST(hr_total AS DOUBLE) / 100 AS high_risk_exposure
FROM grp
)) AS row_count
UNION ALL
SELECT 'vw_risk_by_product' AS view_name, (SELECT count(*) FROM (
WITH l AS (
    SELECT DISTINCT loan_id, CAST(date_trunc('month', CASE
            WHEN issue_month IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL
            WHEN regexp_matches(issue_month, '^[A-Za-z]{3}-[0-9]{4}$')
                THEN try_strptime(upper(substr(issue_month, 1, 1)) || lower(substr(issue_month, 2, 2)) || substr(issue_month, 4), '%b-%Y')
            WHEN regexp_matches(issue_month, '^[0-9]{4}-[0-9]{2}$') THEN try_strptime(issue_month, '%Y-%m')
            WHEN regexp_matches(issue_month, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN try_strptime(issue_month, '%Y-%m-%d')
        END) AS DATE) AS month_start,
        coalesce(CASE WHEN loan_purpose IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE loan_purpose END, 'Unknown') AS loan_purpose,
        coalesce(replace(CASE WHEN term IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE term END, ' months', ''), 'Unknown') AS term_bucket,
        coalesce(CASE WHEN grade IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE grade END, 'Unknown') AS grade,
        CAST(round(CASE WHEN loan_amount > 0 THEN loan_amount END * 100) AS HUGEINT) AS cents,
        CAST(round(CASE WHEN interest_rate BETWEEN 0 AND 100 THEN interest_rate END * 1000) AS HUGEINT) AS rate_milli,
        CASE WHEN upper(trim(CASE WHEN grade IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE grade END, ' ' || chr(9) || chr(13) || chr(10)))
             IN ('D', 'E', 'F', 'G') THEN 1 ELSE 0 END AS hr,
        CASE WHEN num_accounts_120d_past_due > 0 OR num_historical_failed_to_pay > 0
              OR months_since_90d_late < 24 OR months_since_last_delinqu < 24 THEN 1 ELSE 0 END AS br
    FROM loan_book
),
g AS (
    SELECT month_start, loan_purpose, term_bucket, grade, count(*) AS n, sum(cents) AS total,
           sum(CASE WHEN hr = 1 THEN cents ELSE 0 END) AS hr_total,
           sum(rate_milli) AS rate_sum, count(rate_milli) AS rate_n, sum(hr) AS hr_n, sum(br) AS br_n
    FROM l GROUP BY ALL
)
SELECT month_start, loan_purpose, term_bucket, grade, n AS loan_count,
       CAST(total AS DOUBLE) / 100 AS exposure,
       CASE WHEN rate_n > 0 THEN CAST((2 * rate_sum + rate_n) // (2 * rate_n) AS DOUBLE) / 1000 END AS avg_interest_rate,
       CAST((2 * hr_n * 10000 + n) // (2 * n) AS DOUBLE) / 10000 AS high_risk_rate,
       CAST((2 * br_n * 10000 + n) // (2 * n) AS DOUBLE) / 10000 AS behavioral_risk_rate,
       CAST(hr_total AS DOUBLE) / 100 AS high_risk_exposure
FROM g
)) AS row_count
UNION ALL
SELECT 'vw_complaints_monthly' AS view_name, (SELECT count(*) FROM (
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
)) AS row_count
UNION ALL
SELECT 'vw_complaints_product_month' AS view_name, (SELECT count(*) FROM (
WITH bp AS (
    SELECT CAST(date_trunc('month', d) AS DATE) AS month_start, product, count(complaint_id) AS complaints_count
    FROM (SELECT CASE WHEN date_received IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL WHEN regexp_matches(date_received, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(date_received, '%Y-%m-%d') AS DATE) WHEN regexp_matches(date_received, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN CAST(try_strptime(date_received, '%m/%d/%Y') AS DATE) END AS d, CASE WHEN product IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE product END AS product, complaint_id FROM complaint_log)
    WHERE d IS NOT NULL AND product IS NOT NULL GROUP BY 1, 2
)
SELECT month_start, coalesce(product, 'Unknown') AS product, complaints_count FROM bp
)) AS row_count
