-- Monthly macro means inside the loan month window, on the unemployment months.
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
