-- Exposure and risk per issue month, loan purpose, term bucket and raw grade
-- over the decimal-typed loan fact; NULL labels read 'Unknown'. Rounded
-- measures use integer arithmetic (exact, half away from zero; all are
-- non-negative).
WITH l AS (
    SELECT DISTINCT loan_id, CAST(date_trunc('month', CASE
            WHEN issue_month IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL
            WHEN regexp_matches(issue_month, '^[A-Za-z]{3}-[0-9]{4}$')
                THEN try_strptime(upper(substr(issue_month, 1, 1)) || lower(substr(issue_month, 2, 2)) || substr(issue_month, 4), '%b-%Y')
            WHEN regexp_matches(issue_month, '^[0-9]{4}-[0-9]{2}$') THEN try_strptime(issue_month, '%Y-%m')
            WHEN regexp_matches(issue_month, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN try_strptime(issue_month, '%Y-%m-%d')
        END) AS DATE) AS month_start,
        coalesce(CASE WHEN loan_purpose IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE loan_purpose END, 'Unknown') AS loan_purpose,
        coalesce(replace(CASE WHEN term IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE term END, ' months', ''), 'Unknown') AS term_bucket,
        coalesce(CASE WHEN grade IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE grade END, 'Unknown') AS grade,
        CAST(round(CASE WHEN loan_amount > 0 THEN loan_amount END * 100) AS HUGEINT) AS cents,
        CAST(round(CASE WHEN interest_rate BETWEEN 0 AND 100 THEN interest_rate END * 1000) AS HUGEINT) AS rate_milli,
        CASE WHEN upper(trim(CASE WHEN grade IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE grade END, ' ' || chr(9) || chr(13) || chr(10)))
             IN ('D', 'E', 'F', 'G') THEN 1 ELSE 0 END AS hr,
        CASE WHEN num_accounts_120d_past_due > 0 OR num_historical_failed_to_pay > 0
              OR months_since_90d_late < 24 OR months_since_last_delinqu < 24 THEN 1 ELSE 0 END AS br
    FROM loan_book
),
g AS (
    SELECT month_start, loan_purpose, term_bucket, grade, count(*) AS n, sum(cents) AS total,
           sum(CASE WHEN hr = 1 THEN cents ELSE 0 END) AS hr_total,
           sum(rate_milli) AS rate_sum, count(rate_milli) AS rate_n, sum(hr) AS hr_n, sum(br) AS br_n
    FROM l GROUP BY ALL
)
SELECT month_start, loan_purpose, term_bucket, grade, n AS loan_count,
       CAST(total AS DOUBLE) / 100 AS exposure,
       CASE WHEN rate_n > 0 THEN CAST((2 * rate_sum + rate_n) // (2 * rate_n) AS DOUBLE) / 1000 END AS avg_interest_rate,
       CAST((2 * hr_n * 10000 + n) // (2 * n) AS DOUBLE) / 10000 AS high_risk_rate,
       CAST((2 * br_n * 10000 + n) // (2 * n) AS DOUBLE) / 10000 AS behavioral_risk_rate,
       CAST(hr_total AS DOUBLE) / 100 AS high_risk_exposure
FROM g
