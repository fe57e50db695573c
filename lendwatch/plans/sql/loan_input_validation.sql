-- Failing rows per loan check over all delivered rows.
WITH c AS (
    SELECT count(*) FILTER (WHERE issue_month IS NULL OR issue_month IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS null_issue_month,
           count(*) FILTER (WHERE NOT (issue_month IS NULL OR issue_month IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AND CAST(date_trunc('month', CASE WHEN issue_month IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL WHEN regexp_matches(issue_month, '^[A-Za-z]{3}-[0-9]{4}$') THEN try_strptime(upper(substr(issue_month, 1, 1)) || lower(substr(issue_month, 2, 2)) || substr(issue_month, 4), '%b-%Y') WHEN regexp_matches(issue_month, '^[0-9]{4}-[0-9]{2}$') THEN try_strptime(issue_month, '%Y-%m') WHEN regexp_matches(issue_month, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN try_strptime(issue_month, '%Y-%m-%d') END) AS DATE) IS NULL) AS unparsed_issue_month,
           count(*) FILTER (WHERE annual_income <= 0) AS income_not_positive,
           count(*) FILTER (WHERE loan_amount <= 0) AS amount_not_positive,
           count(*) FILTER (WHERE interest_rate < 0 OR interest_rate > 100) AS rate_out_of_range,
           count(*) FILTER (WHERE upper(trim(CASE WHEN grade IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE grade END, ' ' || chr(9) || chr(13) || chr(10))) IS NULL OR upper(trim(CASE WHEN grade IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE grade END, ' ' || chr(9) || chr(13) || chr(10))) NOT IN ('A', 'B', 'C', 'D', 'E', 'F', 'G')) AS unknown_grade,
           count(*) - count(DISTINCT loan_id) AS repeated_rows
    FROM loan_book
)
SELECT check_name, CAST(violations AS BIGINT) AS violations FROM c
UNPIVOT (violations FOR check_name IN (null_issue_month, unparsed_issue_month, income_not_positive, amount_not_positive,
                                        rate_out_of_range, unknown_grade, repeated_rows))
