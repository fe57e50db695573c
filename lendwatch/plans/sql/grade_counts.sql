-- Frequency of each raw grade label, missing left out.
SELECT grade, count(*) AS row_count FROM loan_book
WHERE grade IS NOT NULL AND grade NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') GROUP BY 1
