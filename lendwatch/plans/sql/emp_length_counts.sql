-- Frequency of each employment length, NULL kept.
SELECT emp_length, count(*) AS row_count FROM loan_book GROUP BY 1
