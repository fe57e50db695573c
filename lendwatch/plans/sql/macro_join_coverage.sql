-- Missing share of each aligned macro column inside the loan window (2 places, halves to even).
WITH w AS (SELECT min(CAST(date_trunc('month', CASE WHEN issue_month IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL WHEN regexp_matches(issue_month, '^[A-Za-z]{3}-[0-9]{4}$') THEN try_strptime(upper(substr(issue_month, 1, 1)) || lower(substr(issue_month, 2, 2)) || substr(issue_month, 4), '%b-%Y') WHEN regexp_matches(issue_month, '^[0-9]{4}-[0-9]{2}$') THEN try_strptime(issue_month, '%Y-%m') WHEN regexp_matches(issue_month, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN try_strptime(issue_month, '%Y-%m-%d') END) AS DATE)) AS lo, max(CAST(date_trunc('month', CASE WHEN issue_month IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL WHEN regexp_matches(issue_month, '^[A-Za-z]{3}-[0-9]{4}$') THEN try_strptime(upper(substr(issue_month, 1, 1)) || lower(substr(issue_month, 2, 2)) || substr(issue_month, 4), '%b-%Y') WHEN regexp_matches(issue_month, '^[0-9]{4}-[0-9]{2}$') THEN try_strptime(issue_month, '%Y-%m') WHEN regexp_matches(issue_month, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN try_strptime(issue_month, '%Y-%m-%d') END) AS DATE)) AS hi FROM loan_book),
u AS (
    SELECT m, avg(v) AS v FROM (
        SELECT CAST(date_trunc('month', CASE WHEN regexp_matches(observation_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(observation_date, '%Y-%m-%d') AS DATE) END) AS DATE) AS m, UNRATE AS v FROM unrate
    ), w WHERE m BETWEEN lo AND hi GROUP BY m
),
c AS (
    SELECT m, avg(v) AS v FROM (
        SELECT CAST(date_trunc('month', CASE WHEN regexp_matches(observation_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(observation_date, '%Y-%m-%d') AS DATE) END) AS DATE) AS m, CPALTT01USM657N AS v FROM cpaltt01usm657n
    ), w WHERE m BETWEEN lo AND hi GROUP BY m
),
f AS (
    SELECT m, avg(v) AS v FROM (
        SELECT CAST(date_trunc('month', CASE WHEN regexp_matches(observation_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(observation_date, '%Y-%m-%d') AS DATE) END) AS DATE) AS m, DFF AS v FROM dff
    ), w WHERE m BETWEEN lo AND hi GROUP BY m
),
m AS (SELECT u.v AS unemployment_rate, c.v AS cpi_inflation_proxy, f.v AS fed_funds_rate_avg FROM u LEFT JOIN c ON u.m = c.m LEFT JOIN f ON u.m = f.m)
SELECT 'unemployment_rate' AS column_name, round_even(100.0 * count(*) FILTER (WHERE unemployment_rate IS NULL) / nullif(count(*), 0), 2) AS missing_pct FROM m
UNION ALL SELECT 'cpi_inflation_proxy', round_even(100.0 * count(*) FILTER (WHERE cpi_inflation_proxy IS NULL) / nullif(count(*), 0), 2) FROM m
UNION ALL SELECT 'fed_funds_rate_avg', round_even(100.0 * count(*) FILTER (WHERE fed_funds_rate_avg IS NULL) / nullif(count(*), 0), 2) FROM m
