-- Observed months of loans, in-window unemployment and complaints with calendar labels.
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
