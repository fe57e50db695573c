-- Monthly high-risk share and behavioural rate beside unemployment and the funds rate.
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
, view AS (SELECT g.month_start,
       CAST(year(g.month_start) AS INTEGER) AS year, CAST(month(g.month_start) AS INTEGER) AS month,
       g.n AS loan_count,
       CASE WHEN any_amount THEN CAST(total AS DOUBLE) / 100 END AS total_exposure,
       CAST(hr_total AS DOUBLE) / 100 AS high_risk_exposure,
       CASE WHEN total > 0 THEN CAST((2 * hr_total * 10000 + total) // (2 * total) AS DOUBLE) / 10000 END AS high_risk_exposure_pct,
       CASE WHEN rate_n > 0 THEN CAST((2 * rate_sum + rate_n) // (2 * rate_n) AS DOUBLE) / 1000 END AS avg_interest_rate,
       CAST((2 * br_sum * 10000 + n) // (2 * n) AS DOUBLE) / 10000 AS behavioral_risk_rate,
       macro.unemployment_rate, macro.cpi_proxy, macro.fed_funds_rate
FROM g LEFT JOIN macro ON g.month_start = macro.month_start)
SELECT month_start, high_risk_exposure_pct, behavioral_risk_rate, unemployment_rate, fed_funds_rate FROM view WHERE month_start IS NOT NULL
