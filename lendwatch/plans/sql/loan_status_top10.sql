-- Ten most frequent loan statuses, NULL kept as a value; ties by text.
WITH s AS (SELECT CASE WHEN loan_status IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE loan_status END AS loan_status FROM loan_book)
SELECT loan_status, count(*) AS row_count FROM s GROUP BY 1
ORDER BY row_count DESC, loan_status ASC NULLS FIRST LIMIT 10
