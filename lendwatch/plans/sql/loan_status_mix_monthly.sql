-- Loans, exposure and balance per issue month and status, with the status share of the month.
WITH l AS (
    SELECT DISTINCT loan_id,
        CAST(date_trunc('month', CASE
            WHEN issue_month IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL
            WHEN regexp_matches(issue_month, '^[A-Za-z]{3}-[0-9]{4}$')
                THEN try_strptime(upper(substr(issue_month, 1, 1)) || lower(substr(issue_month, 2, 2)) || substr(issue_month, 4), '%b-%Y')
            WHEN regexp_matches(issue_month, '^[0-9]{4}-[0-9]{2}$') THEN try_strptime(issue_month, '%Y-%m')
            WHEN regexp_matches(issue_month, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN try_strptime(issue_month, '%Y-%m-%d')
        END) AS DATE) AS issue_month_start,
        CASE WHEN loan_status IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE loan_status END AS loan_status,
        CASE WHEN loan_amount > 0 THEN loan_amount END AS loan_amount,
        balance,
        upper(trim(CASE WHEN grade IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE grade END, ' ' || chr(9) || chr(13) || chr(10))) AS grade_clean
    FROM loan_book
),
g AS (
    SELECT issue_month_start, loan_status, count(*) AS loans, sum(loan_amount) AS exposure, sum(balance) AS balance
    FROM l GROUP BY issue_month_start, loan_status
)
SELECT *, loans / sum(loans) OVER (PARTITION BY issue_month_start) AS share_of_month FROM g
