-- Loans behind on payments per clean grade: count, share, charged-off share and their outstanding balance.
WITH l AS (
    SELECT DISTINCT loan_id, upper(trim(CASE WHEN grade IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE grade END, ' ' || chr(9) || chr(13) || chr(10))) AS grade_clean,
           CASE WHEN loan_status IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE loan_status END AS loan_status, balance
    FROM loan_book
)
SELECT grade_clean, count(*) AS loans,
       count(*) FILTER (WHERE loan_status IN ('In Grace Period', 'Late (16-30 days)', 'Late (31-120 days)')) AS delinquent,
       count(*) FILTER (WHERE loan_status IN ('In Grace Period', 'Late (16-30 days)', 'Late (31-120 days)')) / count(*) AS delinquent_share,
       count(*) FILTER (WHERE loan_status = 'Charged Off') / count(*) AS charged_off_share,
       coalesce(sum(balance) FILTER (WHERE loan_status IN ('In Grace Period', 'Late (16-30 days)', 'Late (31-120 days)')), 0) AS delinquent_balance
FROM l GROUP BY grade_clean
