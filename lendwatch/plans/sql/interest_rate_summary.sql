-- Count, mean, sample deviation, min, exact quartiles and max of the raw interest rate.
SELECT count(interest_rate) AS n, avg(interest_rate) AS mean, CASE WHEN count(interest_rate) >= 2 THEN stddev_samp(interest_rate) END AS stddev,
       min(interest_rate) AS min, quantile_cont(interest_rate, 0.25) AS p25, quantile_cont(interest_rate, 0.5) AS p50,
       quantile_cont(interest_rate, 0.75) AS p75, max(interest_rate) AS max
FROM loan_book
