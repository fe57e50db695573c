-- Guarded income and its band per loan.
WITH d AS (
    SELECT DISTINCT loan_id, CAST(date_trunc('month', CASE WHEN issue_month IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL WHEN regexp_matches(issue_month, '^[A-Za-z]{3}-[0-9]{4}$') THEN try_strptime(upper(substr(issue_month, 1, 1)) || lower(substr(issue_month, 2, 2)) || substr(issue_month, 4), '%b-%Y') WHEN regexp_matches(issue_month, '^[0-9]{4}-[0-9]{2}$') THEN try_strptime(issue_month, '%Y-%m') WHEN regexp_matches(issue_month, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN try_strptime(issue_month, '%Y-%m-%d') END) AS DATE) AS issue_month_start,
        CASE WHEN annual_income > 0 THEN annual_income END AS annual_income,
        CASE WHEN loan_amount > 0 THEN loan_amount END AS loan_amount,
        CASE WHEN interest_rate BETWEEN 0 AND 100 THEN interest_rate END AS interest_rate,
        CASE WHEN grade IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE grade END AS grade, upper(trim(CASE WHEN grade IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE grade END, ' ' || chr(9) || chr(13) || chr(10))) AS grade_clean, emp_length, CASE WHEN term IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE term END AS term,
        CASE WHEN loan_purpose IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE loan_purpose END AS loan_purpose, CASE WHEN loan_status IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE loan_status END AS loan_status, balance,
        CASE WHEN num_accounts_120d_past_due > 0 OR num_historical_failed_to_pay > 0
              OR months_since_90d_late < 24 OR months_since_last_delinqu < 24 THEN 1 ELSE 0 END AS behavioral_risk_flag
    FROM loan_book
),
e AS (SELECT quantile_cont(annual_income, [0, 0.25, 0.5, 0.75, 1]) AS q FROM d),
edges AS (
    SELECT CASE WHEN len(list_distinct(q)) = 5 THEN q[2] ELSE 40000 END AS e1,
           CASE WHEN len(list_distinct(q)) = 5 THEN q[3] ELSE 80000 END AS e2,
           CASE WHEN len(list_distinct(q)) = 5 THEN q[4] ELSE 120000 END AS e3
    FROM e
),
loans AS (
    SELECT d.*,
        CASE WHEN grade_clean IN ('A', 'B') THEN 'Low' WHEN grade_clean = 'C' THEN 'Medium'
             WHEN grade_clean IN ('D', 'E', 'F', 'G') THEN 'High' ELSE 'Unknown' END AS risk_band,
        CASE WHEN grade_clean IN ('D', 'E', 'F', 'G') THEN 1 ELSE 0 END AS high_risk_flag,
        CASE WHEN annual_income IS NULL THEN NULL WHEN annual_income <= e1 THEN 'Low' WHEN annual_income <= e2 THEN 'Lower-Mid'
             WHEN annual_income <= e3 THEN 'Upper-Mid' ELSE 'High' END AS income_band,
        CASE WHEN emp_length IS NULL THEN NULL WHEN emp_length <= 0 THEN '0 or less' WHEN emp_length <= 2 THEN '1-2'
             WHEN emp_length <= 5 THEN '3-5' WHEN emp_length <= 10 THEN '6-10' ELSE '10+' END AS emp_length_bucket,
        replace(term, ' months', '') AS term_bucket
    FROM d, edges
)
SELECT loan_id, annual_income, income_band FROM loans
