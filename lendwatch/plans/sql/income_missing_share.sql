-- Share of loans without an income, and without a positive one (2 places, halves to even).
SELECT count(*) AS "rows",
       round_even(100.0 * count(*) FILTER (WHERE annual_income IS NULL) / count(*), 2) AS missing_pct,
       round_even(100.0 * count(*) FILTER (WHERE annual_income IS NULL OR annual_income <= 0) / count(*), 2) AS unusable_pct
FROM loan_book
