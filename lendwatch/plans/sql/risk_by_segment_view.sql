-- Exposure and risk per issue month and borrower segment over the
-- decimal-typed loan fact. Income bands use exact quartiles of the guarded
-- income over one row per loan (fixed 40k/80k/120k edges when quartile
-- edges repeat); NULL labels read 'Unknown'. Rounded measures use integer
-- arithmetic (exact, half away from zero; all are non-negative).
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
