-- Herfindahl index and top share of exposure per issue year across purposes, states and clean grades.
WITH d AS (
    SELECT DISTINCT loan_id, CASE WHEN emp_title IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE emp_title END AS emp_title, emp_length, CASE WHEN state IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE state END AS state, CASE WHEN homeownership IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE homeownership END AS homeownership, CASE WHEN annual_income > 0 THEN annual_income END AS annual_income, CASE WHEN verified_income IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE verified_income END AS verified_income, debt_to_income, months_since_last_delinqu, months_since_90d_late, num_accounts_120d_past_due, num_historical_failed_to_pay, account_never_delinqu_percent, CASE WHEN loan_purpose IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE loan_purpose END AS loan_purpose, CASE WHEN application_type IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE application_type END AS application_type, CASE WHEN loan_amount > 0 THEN loan_amount END AS loan_amount, CASE WHEN term IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE term END AS term, CASE WHEN interest_rate BETWEEN 0 AND 100 THEN interest_rate END AS interest_rate, installment, CASE WHEN grade IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE grade END AS grade, CASE WHEN sub_grade IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE sub_grade END AS sub_grade, CASE WHEN issue_month IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE issue_month END AS issue_month, CASE WHEN loan_status IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE loan_status END AS loan_status, CASE WHEN disbursement_method IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE disbursement_method END AS disbursement_method, balance, CASE WHEN issue_month IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL WHEN regexp_matches(issue_month, '^[A-Za-z]{3}-[0-9]{4}$') THEN CAST(try_strptime(upper(substr(issue_month, 1, 1)) || lower(substr(issue_month, 2, 2)) || substr(issue_month, 4), '%b-%Y') AS DATE) WHEN regexp_matches(issue_month, '^[0-9]{4}-[0-9]{2}$') THEN CAST(try_strptime(issue_month, '%Y-%m') AS DATE) WHEN regexp_matches(issue_month, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(issue_month, '%Y-%m-%d') AS DATE) END AS issue_month_dt, CAST(date_trunc('month', CASE WHEN issue_month IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL WHEN regexp_matches(issue_month, '^[A-Za-z]{3}-[0-9]{4}$') THEN CAST(try_strptime(upper(substr(issue_month, 1, 1)) || lower(substr(issue_month, 2, 2)) || substr(issue_month, 4), '%b-%Y') AS DATE) WHEN regexp_matches(issue_month, '^[0-9]{4}-[0-9]{2}$') THEN CAST(try_strptime(issue_month, '%Y-%m') AS DATE) WHEN regexp_matches(issue_month, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(issue_month, '%Y-%m-%d') AS DATE) END) AS DATE) AS issue_month_start
    FROM loan_book
),
e AS (SELECT quantile_cont(annual_income, [0, 0.25, 0.5, 0.75, 1]) AS q FROM d),
edges AS (SELECT CASE WHEN len(list_distinct(q)) = 5 THEN q[2] ELSE 40000 END AS e1, CASE WHEN len(list_distinct(q)) = 5 THEN q[3] ELSE 80000 END AS e2,
                 CASE WHEN len(list_distinct(q)) = 5 THEN q[4] ELSE 120000 END AS e3 FROM e),
f1 AS (
    SELECT d.*, upper(trim(grade, ' ' || chr(9) || chr(13) || chr(10))) AS grade_clean,
        CASE WHEN annual_income IS NULL THEN NULL WHEN annual_income <= e1 THEN 'Low' WHEN annual_income <= e2 THEN 'Lower-Mid'
             WHEN annual_income <= e3 THEN 'Upper-Mid' ELSE 'High' END AS income_band,
        CASE WHEN emp_length IS NULL THEN NULL WHEN emp_length <= 0 THEN '0 or less' WHEN emp_length <= 2 THEN '1-2'
             WHEN emp_length <= 5 THEN '3-5' WHEN emp_length <= 10 THEN '6-10' ELSE '10+' END AS emp_length_bucket,
        replace(term, ' months', '') AS term_bucket,
        CAST(CASE WHEN num_accounts_120d_past_due > 0 OR num_historical_failed_to_pay > 0 OR months_since_90d_late < 24
                  OR months_since_last_delinqu < 24 THEN 1 ELSE 0 END AS TINYINT) AS behavioral_risk_flag
    FROM d, edges
),
f2 AS (
    SELECT f1.*, CAST(CASE grade_clean WHEN 'A' THEN 1 WHEN 'B' THEN 2 WHEN 'C' THEN 3 WHEN 'D' THEN 4 WHEN 'E' THEN 5 WHEN 'F' THEN 6 WHEN 'G' THEN 7 END AS INTEGER) AS grade_score,
        CASE WHEN grade_clean IN ('A', 'B') THEN 'Low' WHEN grade_clean = 'C' THEN 'Medium' WHEN grade_clean IN ('D', 'E', 'F', 'G') THEN 'High' ELSE 'Unknown' END AS risk_band,
        CAST(CASE WHEN grade_clean IN ('D', 'E', 'F', 'G') THEN 1 ELSE 0 END AS TINYINT) AS high_risk_flag
    FROM f1
),
w AS (SELECT min(CAST(date_trunc('month', CASE WHEN issue_month IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL WHEN regexp_matches(issue_month, '^[A-Za-z]{3}-[0-9]{4}$') THEN CAST(try_strptime(upper(substr(issue_month, 1, 1)) || lower(substr(issue_month, 2, 2)) || substr(issue_month, 4), '%b-%Y') AS DATE) WHEN regexp_matches(issue_month, '^[0-9]{4}-[0-9]{2}$') THEN CAST(try_strptime(issue_month, '%Y-%m') AS DATE) WHEN regexp_matches(issue_month, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(issue_month, '%Y-%m-%d') AS DATE) END) AS DATE)) AS lo, max(CAST(date_trunc('month', CASE WHEN issue_month IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL WHEN regexp_matches(issue_month, '^[A-Za-z]{3}-[0-9]{4}$') THEN CAST(try_strptime(upper(substr(issue_month, 1, 1)) || lower(substr(issue_month, 2, 2)) || substr(issue_month, 4), '%b-%Y') AS DATE) WHEN regexp_matches(issue_month, '^[0-9]{4}-[0-9]{2}$') THEN CAST(try_strptime(issue_month, '%Y-%m') AS DATE) WHEN regexp_matches(issue_month, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(issue_month, '%Y-%m-%d') AS DATE) END) AS DATE)) AS hi FROM loan_book),
u AS (SELECT m, avg(v) AS v FROM (SELECT CAST(date_trunc('month', CASE WHEN regexp_matches(observation_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(observation_date, '%Y-%m-%d') AS DATE) END) AS DATE) AS m, UNRATE AS v FROM unrate), w WHERE m BETWEEN lo AND hi GROUP BY m),
c AS (SELECT m, avg(v) AS v FROM (SELECT CAST(date_trunc('month', CASE WHEN regexp_matches(observation_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(observation_date, '%Y-%m-%d') AS DATE) END) AS DATE) AS m, CPALTT01USM657N AS v FROM cpaltt01usm657n), w WHERE m BETWEEN lo AND hi GROUP BY m),
f AS (SELECT m, avg(v) AS v FROM (SELECT CAST(date_trunc('month', CASE WHEN regexp_matches(observation_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(observation_date, '%Y-%m-%d') AS DATE) END) AS DATE) AS m, DFF AS v FROM dff), w WHERE m BETWEEN lo AND hi GROUP BY m),
macro AS (SELECT u.m AS month_start, u.v AS unemployment_rate, c.v AS cpi_inflation_proxy, f.v AS fed_funds_rate_avg
          FROM u LEFT JOIN c ON u.m = c.m LEFT JOIN f ON u.m = f.m),
lp AS (
    SELECT loan_id, emp_title, emp_length, state, homeownership, annual_income, verified_income, debt_to_income, months_since_last_delinqu, months_since_90d_late, num_accounts_120d_past_due, num_historical_failed_to_pay, account_never_delinqu_percent, loan_purpose, application_type, loan_amount, term, interest_rate, installment, grade, sub_grade, issue_month, loan_status, disbursement_method, balance, issue_month_dt, issue_month_start, grade_clean, grade_score, risk_band, high_risk_flag,
           behavioral_risk_flag, income_band, emp_length_bucket, term_bucket, macro.month_start, unemployment_rate, cpi_inflation_proxy, fed_funds_rate_avg
    FROM f2 LEFT JOIN macro ON f2.issue_month_start = macro.month_start
),
b AS (SELECT CAST(year(issue_month_start) AS INTEGER) AS year, * FROM lp WHERE issue_month_start IS NOT NULL AND loan_amount IS NOT NULL),
s AS (SELECT year, 'loan_purpose' AS dimension, loan_purpose AS category, sum(loan_amount) AS e FROM b GROUP BY ALL
      UNION ALL SELECT year, 'state', state, sum(loan_amount) FROM b GROUP BY ALL
      UNION ALL SELECT year, 'grade_clean', grade_clean, sum(loan_amount) FROM b GROUP BY ALL),
sh AS (SELECT *, e / sum(e) OVER (PARTITION BY year, dimension) AS share FROM s)
SELECT year, dimension, count(*) AS categories, sum(share * share) AS hhi, max(share) AS top_share FROM sh GROUP BY 1, 2
