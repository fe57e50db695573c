-- First and last parsed issue month of the loan book.
WITH parsed AS (
    SELECT *, CAST(date_trunc('month', CASE
        WHEN issue_month IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL
        WHEN regexp_matches(issue_month, '^[A-Za-z]{3}-[0-9]{4}$')
            THEN try_strptime(upper(substr(issue_month, 1, 1)) || lower(substr(issue_month, 2, 2)) || substr(issue_month, 4), '%b-%Y')
        WHEN regexp_matches(issue_month, '^[0-9]{4}-[0-9]{2}$') THEN try_strptime(issue_month, '%Y-%m')
        WHEN regexp_matches(issue_month, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN try_strptime(issue_month, '%Y-%m-%d')
    END) AS DATE) AS m
    FROM loan_book
)
SELECT min(m) AS min_month, max(m) AS max_month FROM parsed
