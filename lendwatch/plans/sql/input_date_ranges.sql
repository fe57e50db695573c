-- Parsed range, parsed, missing and unparsed rows of every raw date column.
SELECT 'loan_book' AS dataset, 'issue_month' AS column_name, min(p) AS min_date, max(p) AS max_date, count(p) AS parsed_rows,
       count(*) FILTER (WHERE issue_month IS NULL OR issue_month IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS missing_rows, count(*) FILTER (WHERE NOT (issue_month IS NULL OR issue_month IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AND p IS NULL) AS unparsed_rows
FROM (SELECT *, CAST(date_trunc('month', CASE WHEN issue_month IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL WHEN regexp_matches(issue_month, '^[A-Za-z]{3}-[0-9]{4}$') THEN try_strptime(upper(substr(issue_month, 1, 1)) || lower(substr(issue_month, 2, 2)) || substr(issue_month, 4), '%b-%Y') WHEN regexp_matches(issue_month, '^[0-9]{4}-[0-9]{2}$') THEN try_strptime(issue_month, '%Y-%m') WHEN regexp_matches(issue_month, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN try_strptime(issue_month, '%Y-%m-%d') END) AS DATE) AS p FROM loan_book)
UNION ALL
SELECT 'complaint_log' AS dataset, 'date_received' AS column_name, min(p) AS min_date, max(p) AS max_date, count(p) AS parsed_rows,
       count(*) FILTER (WHERE date_received IS NULL OR date_received IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS missing_rows, count(*) FILTER (WHERE NOT (date_received IS NULL OR date_received IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AND p IS NULL) AS unparsed_rows
FROM (SELECT *, CASE WHEN date_received IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL WHEN regexp_matches(date_received, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(date_received, '%Y-%m-%d') AS DATE) WHEN regexp_matches(date_received, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN CAST(try_strptime(date_received, '%m/%d/%Y') AS DATE) END AS p FROM complaint_log)
UNION ALL
SELECT 'complaint_log' AS dataset, 'date_sent_to_company' AS column_name, min(p) AS min_date, max(p) AS max_date, count(p) AS parsed_rows,
       count(*) FILTER (WHERE date_sent_to_company IS NULL OR date_sent_to_company IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS missing_rows, count(*) FILTER (WHERE NOT (date_sent_to_company IS NULL OR date_sent_to_company IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AND p IS NULL) AS unparsed_rows
FROM (SELECT *, CASE WHEN date_sent_to_company IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL WHEN regexp_matches(date_sent_to_company, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(date_sent_to_company, '%Y-%m-%d') AS DATE) WHEN regexp_matches(date_sent_to_company, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN CAST(try_strptime(date_sent_to_company, '%m/%d/%Y') AS DATE) END AS p FROM complaint_log)
UNION ALL
SELECT 'unrate' AS dataset, 'observation_date' AS column_name, min(p) AS min_date, max(p) AS max_date, count(p) AS parsed_rows,
       count(*) FILTER (WHERE observation_date IS NULL OR observation_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS missing_rows, count(*) FILTER (WHERE NOT (observation_date IS NULL OR observation_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AND p IS NULL) AS unparsed_rows
FROM (SELECT *, CASE WHEN regexp_matches(observation_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(observation_date, '%Y-%m-%d') AS DATE) END AS p FROM unrate)
UNION ALL
SELECT 'cpaltt01usm657n' AS dataset, 'observation_date' AS column_name, min(p) AS min_date, max(p) AS max_date, count(p) AS parsed_rows,
       count(*) FILTER (WHERE observation_date IS NULL OR observation_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS missing_rows, count(*) FILTER (WHERE NOT (observation_date IS NULL OR observation_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AND p IS NULL) AS unparsed_rows
FROM (SELECT *, CASE WHEN regexp_matches(observation_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(observation_date, '%Y-%m-%d') AS DATE) END AS p FROM cpaltt01usm657n)
UNION ALL
SELECT 'dff' AS dataset, 'observation_date' AS column_name, min(p) AS min_date, max(p) AS max_date, count(p) AS parsed_rows,
       count(*) FILTER (WHERE observation_date IS NULL OR observation_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS missing_rows, count(*) FILTER (WHERE NOT (observation_date IS NULL OR observation_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AND p IS NULL) AS unparsed_rows
FROM (SELECT *, CASE WHEN regexp_matches(observation_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(observation_date, '%Y-%m-%d') AS DATE) END AS p FROM dff)
