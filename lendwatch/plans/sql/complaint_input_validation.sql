-- Failing rows per complaint-feed check.
WITH p AS (SELECT *, CASE WHEN date_received IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL WHEN regexp_matches(date_received, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(date_received, '%Y-%m-%d') AS DATE) WHEN regexp_matches(date_received, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN CAST(try_strptime(date_received, '%m/%d/%Y') AS DATE) END AS r, CASE WHEN date_sent_to_company IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL WHEN regexp_matches(date_sent_to_company, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(date_sent_to_company, '%Y-%m-%d') AS DATE) WHEN regexp_matches(date_sent_to_company, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN CAST(try_strptime(date_sent_to_company, '%m/%d/%Y') AS DATE) END AS s, CASE WHEN product IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE product END AS prod FROM complaint_log),
ids AS (SELECT complaint_id, count(*) AS n FROM complaint_log WHERE complaint_id IS NOT NULL GROUP BY 1),
c AS (
    SELECT
        count(*) FILTER (WHERE date_received IS NULL OR date_received IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS null_date_received,
        count(*) FILTER (WHERE NOT (date_received IS NULL OR date_received IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AND r IS NULL) AS unparsed_date_received,
        count(*) FILTER (WHERE NOT (date_sent_to_company IS NULL OR date_sent_to_company IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AND s IS NULL) AS unparsed_date_sent,
        count(*) FILTER (WHERE r IS NOT NULL AND s IS NOT NULL AND s < r) AS sent_before_received,
        count(*) FILTER (WHERE complaint_id IS NULL) AS null_complaint_id,
        (SELECT coalesce(sum(n) FILTER (WHERE n > 1), 0) FROM ids) AS repeated_complaint_id,
        (SELECT count(*) FROM complaint_log) - (SELECT count(*) FROM (SELECT DISTINCT * FROM complaint_log)) AS exact_copy_rows,
        count(*) FILTER (WHERE prod IS NOT NULL AND prod <> trim(prod, ' ' || chr(9) || chr(13) || chr(10))) AS untidy_product
    FROM p
)
SELECT check_name, CAST(violations AS BIGINT) AS violations FROM c
UNPIVOT (violations FOR check_name IN (null_date_received, unparsed_date_received, unparsed_date_sent, sent_before_received,
                                        null_complaint_id, repeated_complaint_id, exact_copy_rows, untidy_product))
