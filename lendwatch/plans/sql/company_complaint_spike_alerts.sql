-- Company-months from 2019-07 with at least 20 current complaints and at least three times the mean of the six calendar months before.
WITH processed AS (
    SELECT
        CASE WHEN date_received IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL WHEN regexp_matches(date_received, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(date_received, '%Y-%m-%d') AS DATE) WHEN regexp_matches(date_received, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN CAST(try_strptime(date_received, '%m/%d/%Y') AS DATE) END AS date_received,
        CASE WHEN product IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE product END AS product,
        CASE WHEN sub_product IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE sub_product END AS sub_product,
        CASE WHEN issue IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE issue END AS issue,
        CASE WHEN sub_issue IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE sub_issue END AS sub_issue,
        CASE WHEN consumer_complaint_narrative IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE consumer_complaint_narrative END AS complaint_narrative,
        CASE WHEN company_public_response IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE company_public_response END AS company_public_response,
        CASE WHEN company IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE company END AS company,
        CASE WHEN state IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE state END AS state,
        CASE WHEN zip_code IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE zip_code END AS zip_code,
        CASE WHEN tags IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE tags END AS tags,
        CASE WHEN consumer_consent_provided IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE consumer_consent_provided END AS consumer_consent_provided,
        CASE WHEN submitted_via IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE submitted_via END AS submitted_via,
        CASE WHEN date_sent_to_company IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL WHEN regexp_matches(date_sent_to_company, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(date_sent_to_company, '%Y-%m-%d') AS DATE) WHEN regexp_matches(date_sent_to_company, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN CAST(try_strptime(date_sent_to_company, '%m/%d/%Y') AS DATE) END AS date_sent_to_company,
        CASE WHEN company_response_to_consumer IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE company_response_to_consumer END AS company_response,
        CASE WHEN timely_response IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE timely_response END AS timely_response,
        CASE WHEN consumer_disputed IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE consumer_disputed END AS consumer_disputed,
        complaint_id,
        published_at
    FROM complaint_log
),
current AS (
    SELECT * EXCLUDE (_rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY complaint_id ORDER BY published_at DESC, date_received DESC NULLS LAST, product DESC NULLS LAST, sub_product DESC NULLS LAST, issue DESC NULLS LAST, sub_issue DESC NULLS LAST, complaint_narrative DESC NULLS LAST, company_public_response DESC NULLS LAST, company DESC NULLS LAST, state DESC NULLS LAST, zip_code DESC NULLS LAST, tags DESC NULLS LAST, consumer_consent_provided DESC NULLS LAST, submitted_via DESC NULLS LAST, date_sent_to_company DESC NULLS LAST, company_response DESC NULLS LAST, timely_response DESC NULLS LAST, consumer_disputed DESC NULLS LAST) AS _rn
        FROM processed WHERE complaint_id IS NOT NULL
    ) WHERE _rn = 1
),
g AS (SELECT company, CAST(date_trunc('month', date_received) AS DATE) AS month_start, count(*) AS complaints
      FROM current WHERE date_received IS NOT NULL GROUP BY ALL),
t AS (SELECT a.company, a.month_start, a.complaints,
             coalesce((SELECT sum(b.complaints) FROM g b WHERE b.company = a.company
                       AND b.month_start >= a.month_start - INTERVAL 6 MONTH AND b.month_start < a.month_start), 0) / 6.0 AS trailing_mean
      FROM g a)
SELECT * FROM t WHERE month_start >= DATE '2019-07-01' AND complaints >= 20 AND complaints >= 3 * trailing_mean
