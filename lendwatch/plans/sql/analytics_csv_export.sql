-- Data rows exported for each of the ten tables.
SELECT 'macro_monthly_processed' AS table_name, (SELECT count(*) FROM (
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
fm AS (SELECT m, avg(v) AS v FROM f, w WHERE m BETWEEN lo AND hi GROUP BY m)
SELECT um.m AS month_start, um.v AS unemployment_rate, cm.v AS cpi_inflation_proxy, fm.v AS fed_funds_rate_avg
FROM um LEFT JOIN cm ON um.m = cm.m LEFT JOIN fm ON um.m = fm.m
)) AS row_count
UNION ALL
SELECT 'fact_macro_monthly' AS table_name, (SELECT count(*) FROM (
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
fm AS (SELECT m, avg(v) AS v FROM f, w WHERE m BETWEEN lo AND hi GROUP BY m)
SELECT um.m AS month_start, um.v AS unemployment_rate, cm.v AS cpi_inflation_proxy, fm.v AS fed_funds_rate_avg
FROM um LEFT JOIN cm ON um.m = cm.m LEFT JOIN fm ON um.m = fm.m
)) AS row_count
UNION ALL
SELECT 'loans_processed' AS table_name, (SELECT count(*) FROM (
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
)
SELECT * FROM lp
)) AS row_count
UNION ALL
SELECT 'complaints_processed' AS table_name, (SELECT count(*) FROM (
WITH processed AS (
    SELECT
        CASE WHEN date_received IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL WHEN regexp_matches(date_received, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(date_received, '%Y-%m-%d') AS DATE) WHEN regexp_matches(date_received, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN CAST(try_strptime(date_received, '%m/%d/%Y') AS DATE) END AS date_received,
        CASE WHEN product IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE product END AS product,
        CASE WHEN sub_product IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE sub_product END AS sub_product,
        CASE WHEN issue IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE issue END AS issue,
        CASE WHEN sub_issue IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE sub_issue END AS sub_issue,
        CASE WHEN consumer_complaint_narrative IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE consumer_complaint_narrative END AS complaint_narrative,
        CASE WHEN company_public_response IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE company_public_response END AS company_public_response,
        CASE WHEN company IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE company END AS company,
        CASE WHEN state IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE state END AS state,
        CASE WHEN zip_code IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE zip_code END AS zip_code,
        CASE WHEN tags IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE tags END AS tags,
        CASE WHEN consumer_consent_provided IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE consumer_consent_provided END AS consumer_consent_provided,
        CASE WHEN submitted_via IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE submitted_via END AS submitted_via,
        CASE WHEN date_sent_to_company IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL WHEN regexp_matches(date_sent_to_company, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(date_sent_to_company, '%Y-%m-%d') AS DATE) WHEN regexp_matches(date_sent_to_company, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN CAST(try_strptime(date_sent_to_company, '%m/%d/%Y') AS DATE) END AS date_sent_to_company,
        CASE WHEN company_response_to_consumer IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE company_response_to_consumer END AS company_response,
        CASE WHEN timely_response IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE timely_response END AS timely_response,
        CASE WHEN consumer_disputed IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE consumer_disputed END AS consumer_disputed,
        complaint_id,
        published_at
    FROM complaint_log
)
SELECT * FROM processed
)) AS row_count
UNION ALL
SELECT 'fact_loans' AS table_name, (SELECT count(*) FROM (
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
)
SELECT loan_id, issue_month_start, loan_amount, interest_rate, installment, balance, loan_status, high_risk_flag, behavioral_risk_flag, risk_band, income_band, emp_length_bucket, term, term_bucket, loan_purpose, grade, sub_grade, homeownership, verified_income, debt_to_income, unemployment_rate, cpi_inflation_proxy, fed_funds_rate_avg FROM lp
)) AS row_count
UNION ALL
SELECT 'fact_complaints_monthly' AS table_name, (SELECT count(*) FROM (
WITH c AS (SELECT CASE
        WHEN date_received IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL
        WHEN regexp_matches(date_received, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(date_received, '%Y-%m-%d') AS DATE)
        WHEN regexp_matches(date_received, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN CAST(try_strptime(date_received, '%m/%d/%Y') AS DATE)
    END AS d, complaint_id FROM complaint_log)
SELECT CAST(date_trunc('month', d) AS DATE) AS month_start, count(complaint_id) AS complaints_count
FROM c WHERE d IS NOT NULL GROUP BY 1
)) AS row_count
UNION ALL
SELECT 'fact_complaints_by_product_month' AS table_name, (SELECT count(*) FROM (
WITH c AS (
    SELECT CASE
        WHEN date_received IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL
        WHEN regexp_matches(date_received, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(date_received, '%Y-%m-%d') AS DATE)
        WHEN regexp_matches(date_received, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN CAST(try_strptime(date_received, '%m/%d/%Y') AS DATE)
    END AS d, CASE WHEN product IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE product END AS product, complaint_id
    FROM complaint_log
)
SELECT CAST(date_trunc('month', d) AS DATE) AS month_start, product, count(complaint_id) AS complaints_count
FROM c WHERE d IS NOT NULL AND product IS NOT NULL GROUP BY 1, 2
)) AS row_count
UNION ALL
SELECT 'dim_time' AS table_name, (SELECT count(*) FROM (
WITH w AS (SELECT min(CAST(date_trunc('month', CASE WHEN issue_month IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL WHEN regexp_matches(issue_month, '^[A-Za-z]{3}-[0-9]{4}$') THEN try_strptime(upper(substr(issue_month, 1, 1)) || lower(substr(issue_month, 2, 2)) || substr(issue_month, 4), '%b-%Y') WHEN regexp_matches(issue_month, '^[0-9]{4}-[0-9]{2}$') THEN try_strptime(issue_month, '%Y-%m') WHEN regexp_matches(issue_month, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN try_strptime(issue_month, '%Y-%m-%d') END) AS DATE)) AS lo, max(CAST(date_trunc('month', CASE WHEN issue_month IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL WHEN regexp_matches(issue_month, '^[A-Za-z]{3}-[0-9]{4}$') THEN try_strptime(upper(substr(issue_month, 1, 1)) || lower(substr(issue_month, 2, 2)) || substr(issue_month, 4), '%b-%Y') WHEN regexp_matches(issue_month, '^[0-9]{4}-[0-9]{2}$') THEN try_strptime(issue_month, '%Y-%m') WHEN regexp_matches(issue_month, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN try_strptime(issue_month, '%Y-%m-%d') END) AS DATE)) AS hi FROM loan_book),
u AS (
    SELECT m, avg(v) AS v FROM (
        SELECT CAST(date_trunc('month', CASE WHEN regexp_matches(observation_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(observation_date, '%Y-%m-%d') AS DATE) END) AS DATE) AS m, UNRATE AS v FROM unrate
    ), w WHERE m BETWEEN lo AND hi GROUP BY m
),
months AS (
    SELECT CAST(date_trunc('month', CASE WHEN issue_month IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL WHEN regexp_matches(issue_month, '^[A-Za-z]{3}-[0-9]{4}$') THEN try_strptime(upper(substr(issue_month, 1, 1)) || lower(substr(issue_month, 2, 2)) || substr(issue_month, 4), '%b-%Y') WHEN regexp_matches(issue_month, '^[0-9]{4}-[0-9]{2}$') THEN try_strptime(issue_month, '%Y-%m') WHEN regexp_matches(issue_month, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN try_strptime(issue_month, '%Y-%m-%d') END) AS DATE) AS month_start FROM loan_book
    UNION SELECT m FROM u
    UNION SELECT CAST(date_trunc('month', d) AS DATE) FROM (SELECT CASE WHEN date_received IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL WHEN regexp_matches(date_received, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(date_received, '%Y-%m-%d') AS DATE) WHEN regexp_matches(date_received, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN CAST(try_strptime(date_received, '%m/%d/%Y') AS DATE) END AS d FROM complaint_log)
)
SELECT month_start, CAST(year(month_start) AS INTEGER) AS year, CAST(month(month_start) AS INTEGER) AS month,
       year(month_start) || 'Q' || quarter(month_start) AS quarter FROM months WHERE month_start IS NOT NULL
)) AS row_count
UNION ALL
SELECT 'dim_borrower_segment' AS table_name, (SELECT count(*) FROM (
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
dim AS (SELECT CAST(row_number() OVER (ORDER BY homeownership ASC NULLS FIRST, verified_income ASC NULLS FIRST, income_band ASC NULLS FIRST, emp_length_bucket ASC NULLS FIRST, state ASC NULLS FIRST) AS INTEGER) AS borrower_segment_id, * FROM (SELECT DISTINCT homeownership, verified_income, income_band, emp_length_bucket, state FROM lp))
SELECT * FROM dim
)) AS row_count
UNION ALL
SELECT 'dim_loan_product' AS table_name, (SELECT count(*) FROM (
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
dim AS (SELECT CAST(row_number() OVER (ORDER BY loan_purpose ASC NULLS FIRST, term ASC NULLS FIRST, term_bucket ASC NULLS FIRST, grade ASC NULLS FIRST, sub_grade ASC NULLS FIRST, disbursement_method ASC NULLS FIRST, application_type ASC NULLS FIRST) AS INTEGER) AS loan_product_id, * FROM (SELECT DISTINCT loan_purpose, term, term_bucket, grade, sub_grade, disbursement_method, application_type FROM lp))
SELECT * FROM dim
)) AS row_count
