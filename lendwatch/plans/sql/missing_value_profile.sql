-- Percent of missing cells (NULL, or a missing marker in text) per delivered column.
SELECT 'loan_book' AS dataset, 'loan_id' AS column_name, 100.0 * count(*) FILTER (WHERE loan_id IS NULL) / count(*) AS missing_pct FROM loan_book
UNION ALL
SELECT 'loan_book' AS dataset, 'emp_title' AS column_name, 100.0 * count(*) FILTER (WHERE emp_title IS NULL OR emp_title IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) / count(*) AS missing_pct FROM loan_book
UNION ALL
SELECT 'loan_book' AS dataset, 'emp_length' AS column_name, 100.0 * count(*) FILTER (WHERE emp_length IS NULL) / count(*) AS missing_pct FROM loan_book
UNION ALL
SELECT 'loan_book' AS dataset, 'state' AS column_name, 100.0 * count(*) FILTER (WHERE state IS NULL OR state IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) / count(*) AS missing_pct FROM loan_book
UNION ALL
SELECT 'loan_book' AS dataset, 'homeownership' AS column_name, 100.0 * count(*) FILTER (WHERE homeownership IS NULL OR homeownership IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) / count(*) AS missing_pct FROM loan_book
UNION ALL
SELECT 'loan_book' AS dataset, 'annual_income' AS column_name, 100.0 * count(*) FILTER (WHERE annual_income IS NULL) / count(*) AS missing_pct FROM loan_book
UNION ALL
SELECT 'loan_book' AS dataset, 'verified_income' AS column_name, 100.0 * count(*) FILTER (WHERE verified_income IS NULL OR verified_income IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) / count(*) AS missing_pct FROM loan_book
UNION ALL
SELECT 'loan_book' AS dataset, 'debt_to_income' AS column_name, 100.0 * count(*) FILTER (WHERE debt_to_income IS NULL) / count(*) AS missing_pct FROM loan_book
UNION ALL
SELECT 'loan_book' AS dataset, 'annual_income_joint' AS column_name, 100.0 * count(*) FILTER (WHERE annual_income_joint IS NULL) / count(*) AS missing_pct FROM loan_book
UNION ALL
SELECT 'loan_book' AS dataset, 'verification_income_joint' AS column_name, 100.0 * count(*) FILTER (WHERE verification_income_joint IS NULL OR verification_income_joint IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) / count(*) AS missing_pct FROM loan_book
UNION ALL
SELECT 'loan_book' AS dataset, 'debt_to_income_joint' AS column_name, 100.0 * count(*) FILTER (WHERE debt_to_income_joint IS NULL) / count(*) AS missing_pct FROM loan_book
UNION ALL
SELECT 'loan_book' AS dataset, 'months_since_last_delinqu' AS column_name, 100.0 * count(*) FILTER (WHERE months_since_last_delinqu IS NULL) / count(*) AS missing_pct FROM loan_book
UNION ALL
SELECT 'loan_book' AS dataset, 'months_since_90d_late' AS column_name, 100.0 * count(*) FILTER (WHERE months_since_90d_late IS NULL) / count(*) AS missing_pct FROM loan_book
UNION ALL
SELECT 'loan_book' AS dataset, 'num_accounts_120d_past_due' AS column_name, 100.0 * count(*) FILTER (WHERE num_accounts_120d_past_due IS NULL) / count(*) AS missing_pct FROM loan_book
UNION ALL
SELECT 'loan_book' AS dataset, 'num_historical_failed_to_pay' AS column_name, 100.0 * count(*) FILTER (WHERE num_historical_failed_to_pay IS NULL) / count(*) AS missing_pct FROM loan_book
UNION ALL
SELECT 'loan_book' AS dataset, 'account_never_delinqu_percent' AS column_name, 100.0 * count(*) FILTER (WHERE account_never_delinqu_percent IS NULL) / count(*) AS missing_pct FROM loan_book
UNION ALL
SELECT 'loan_book' AS dataset, 'loan_purpose' AS column_name, 100.0 * count(*) FILTER (WHERE loan_purpose IS NULL OR loan_purpose IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) / count(*) AS missing_pct FROM loan_book
UNION ALL
SELECT 'loan_book' AS dataset, 'application_type' AS column_name, 100.0 * count(*) FILTER (WHERE application_type IS NULL OR application_type IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) / count(*) AS missing_pct FROM loan_book
UNION ALL
SELECT 'loan_book' AS dataset, 'loan_amount' AS column_name, 100.0 * count(*) FILTER (WHERE loan_amount IS NULL) / count(*) AS missing_pct FROM loan_book
UNION ALL
SELECT 'loan_book' AS dataset, 'term' AS column_name, 100.0 * count(*) FILTER (WHERE term IS NULL OR term IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) / count(*) AS missing_pct FROM loan_book
UNION ALL
SELECT 'loan_book' AS dataset, 'interest_rate' AS column_name, 100.0 * count(*) FILTER (WHERE interest_rate IS NULL) / count(*) AS missing_pct FROM loan_book
UNION ALL
SELECT 'loan_book' AS dataset, 'installment' AS column_name, 100.0 * count(*) FILTER (WHERE installment IS NULL) / count(*) AS missing_pct FROM loan_book
UNION ALL
SELECT 'loan_book' AS dataset, 'grade' AS column_name, 100.0 * count(*) FILTER (WHERE grade IS NULL OR grade IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) / count(*) AS missing_pct FROM loan_book
UNION ALL
SELECT 'loan_book' AS dataset, 'sub_grade' AS column_name, 100.0 * count(*) FILTER (WHERE sub_grade IS NULL OR sub_grade IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) / count(*) AS missing_pct FROM loan_book
UNION ALL
SELECT 'loan_book' AS dataset, 'issue_month' AS column_name, 100.0 * count(*) FILTER (WHERE issue_month IS NULL OR issue_month IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) / count(*) AS missing_pct FROM loan_book
UNION ALL
SELECT 'loan_book' AS dataset, 'loan_status' AS column_name, 100.0 * count(*) FILTER (WHERE loan_status IS NULL OR loan_status IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) / count(*) AS missing_pct FROM loan_book
UNION ALL
SELECT 'loan_book' AS dataset, 'disbursement_method' AS column_name, 100.0 * count(*) FILTER (WHERE disbursement_method IS NULL OR disbursement_method IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) / count(*) AS missing_pct FROM loan_book
UNION ALL
SELECT 'loan_book' AS dataset, 'balance' AS column_name, 100.0 * count(*) FILTER (WHERE balance IS NULL) / count(*) AS missing_pct FROM loan_book
UNION ALL
SELECT 'complaint_log' AS dataset, 'date_received' AS column_name, 100.0 * count(*) FILTER (WHERE date_received IS NULL OR date_received IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) / count(*) AS missing_pct FROM complaint_log
UNION ALL
SELECT 'complaint_log' AS dataset, 'product' AS column_name, 100.0 * count(*) FILTER (WHERE product IS NULL OR product IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) / count(*) AS missing_pct FROM complaint_log
UNION ALL
SELECT 'complaint_log' AS dataset, 'sub_product' AS column_name, 100.0 * count(*) FILTER (WHERE sub_product IS NULL OR sub_product IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) / count(*) AS missing_pct FROM complaint_log
UNION ALL
SELECT 'complaint_log' AS dataset, 'issue' AS column_name, 100.0 * count(*) FILTER (WHERE issue IS NULL OR issue IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) / count(*) AS missing_pct FROM complaint_log
UNION ALL
SELECT 'complaint_log' AS dataset, 'sub_issue' AS column_name, 100.0 * count(*) FILTER (WHERE sub_issue IS NULL OR sub_issue IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) / count(*) AS missing_pct FROM complaint_log
UNION ALL
SELECT 'complaint_log' AS dataset, 'consumer_complaint_narrative' AS column_name, 100.0 * count(*) FILTER (WHERE consumer_complaint_narrative IS NULL OR consumer_complaint_narrative IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) / count(*) AS missing_pct FROM complaint_log
UNION ALL
SELECT 'complaint_log' AS dataset, 'company_public_response' AS column_name, 100.0 * count(*) FILTER (WHERE company_public_response IS NULL OR company_public_response IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) / count(*) AS missing_pct FROM complaint_log
UNION ALL
SELECT 'complaint_log' AS dataset, 'company' AS column_name, 100.0 * count(*) FILTER (WHERE company IS NULL OR company IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) / count(*) AS missing_pct FROM complaint_log
UNION ALL
SELECT 'complaint_log' AS dataset, 'state' AS column_name, 100.0 * count(*) FILTER (WHERE state IS NULL OR state IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) / count(*) AS missing_pct FROM complaint_log
UNION ALL
SELECT 'complaint_log' AS dataset, 'zip_code' AS column_name, 100.0 * count(*) FILTER (WHERE zip_code IS NULL OR zip_code IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) / count(*) AS missing_pct FROM complaint_log
UNION ALL
SELECT 'complaint_log' AS dataset, 'tags' AS column_name, 100.0 * count(*) FILTER (WHERE tags IS NULL OR tags IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) / count(*) AS missing_pct FROM complaint_log
UNION ALL
SELECT 'complaint_log' AS dataset, 'consumer_consent_provided' AS column_name, 100.0 * count(*) FILTER (WHERE consumer_consent_provided IS NULL OR consumer_consent_provided IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) / count(*) AS missing_pct FROM complaint_log
UNION ALL
SELECT 'complaint_log' AS dataset, 'submitted_via' AS column_name, 100.0 * count(*) FILTER (WHERE submitted_via IS NULL OR submitted_via IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) / count(*) AS missing_pct FROM complaint_log
UNION ALL
SELECT 'complaint_log' AS dataset, 'date_sent_to_company' AS column_name, 100.0 * count(*) FILTER (WHERE date_sent_to_company IS NULL OR date_sent_to_company IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) / count(*) AS missing_pct FROM complaint_log
UNION ALL
SELECT 'complaint_log' AS dataset, 'company_response_to_consumer' AS column_name, 100.0 * count(*) FILTER (WHERE company_response_to_consumer IS NULL OR company_response_to_consumer IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) / count(*) AS missing_pct FROM complaint_log
UNION ALL
SELECT 'complaint_log' AS dataset, 'timely_response' AS column_name, 100.0 * count(*) FILTER (WHERE timely_response IS NULL OR timely_response IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) / count(*) AS missing_pct FROM complaint_log
UNION ALL
SELECT 'complaint_log' AS dataset, 'consumer_disputed' AS column_name, 100.0 * count(*) FILTER (WHERE consumer_disputed IS NULL OR consumer_disputed IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) / count(*) AS missing_pct FROM complaint_log
UNION ALL
SELECT 'complaint_log' AS dataset, 'complaint_id' AS column_name, 100.0 * count(*) FILTER (WHERE complaint_id IS NULL) / count(*) AS missing_pct FROM complaint_log
UNION ALL
SELECT 'complaint_log' AS dataset, 'published_at' AS column_name, 100.0 * count(*) FILTER (WHERE published_at IS NULL) / count(*) AS missing_pct FROM complaint_log
UNION ALL
SELECT 'unrate' AS dataset, 'observation_date' AS column_name, 100.0 * count(*) FILTER (WHERE observation_date IS NULL OR observation_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) / count(*) AS missing_pct FROM unrate
UNION ALL
SELECT 'unrate' AS dataset, 'UNRATE' AS column_name, 100.0 * count(*) FILTER (WHERE UNRATE IS NULL) / count(*) AS missing_pct FROM unrate
UNION ALL
SELECT 'cpaltt01usm657n' AS dataset, 'observation_date' AS column_name, 100.0 * count(*) FILTER (WHERE observation_date IS NULL OR observation_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) / count(*) AS missing_pct FROM cpaltt01usm657n
UNION ALL
SELECT 'cpaltt01usm657n' AS dataset, 'CPALTT01USM657N' AS column_name, 100.0 * count(*) FILTER (WHERE CPALTT01USM657N IS NULL) / count(*) AS missing_pct FROM cpaltt01usm657n
UNION ALL
SELECT 'dff' AS dataset, 'observation_date' AS column_name, 100.0 * count(*) FILTER (WHERE observation_date IS NULL OR observation_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) / count(*) AS missing_pct FROM dff
UNION ALL
SELECT 'dff' AS dataset, 'DFF' AS column_name, 100.0 * count(*) FILTER (WHERE DFF IS NULL) / count(*) AS missing_pct FROM dff
