-- Headline figures over one row per loan with guarded amounts and rates.
WITH l AS (
    SELECT DISTINCT loan_id,
        CASE WHEN loan_amount > 0 THEN loan_amount END AS amount,
        CASE WHEN interest_rate BETWEEN 0 AND 100 THEN interest_rate END AS rate,
        CASE WHEN upper(trim(CASE WHEN grade IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE grade END, ' ' || chr(9) || chr(13) || chr(10)))
             IN ('D', 'E', 'F', 'G') THEN 1 ELSE 0 END AS hr,
        CASE WHEN num_accounts_120d_past_due > 0 OR num_historical_failed_to_pay > 0
              OR months_since_90d_late < 24 OR months_since_last_delinqu < 24 THEN 1 ELSE 0 END AS br
    FROM loan_book
)
SELECT count(*) AS loan_count, sum(amount) AS total_exposure,
       sum(CASE WHEN hr = 1 THEN amount END) AS high_risk_exposure,
       sum(CASE WHEN hr = 1 THEN amount END) / nullif(sum(amount), 0) AS high_risk_exposure_share,
       avg(hr) AS high_risk_rate, avg(br) AS behavioral_risk_rate, avg(rate) AS avg_interest_rate
FROM l
