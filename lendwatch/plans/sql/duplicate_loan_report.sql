-- Loans delivered more than once.
SELECT loan_id, count(*) AS row_count FROM loan_book GROUP BY 1 HAVING count(*) > 1
