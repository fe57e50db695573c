-- Ten most frequent products, missing left out; ties by text.
SELECT product, count(*) AS row_count FROM complaint_log
WHERE product IS NOT NULL AND product NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') GROUP BY 1
ORDER BY row_count DESC, product ASC LIMIT 10
