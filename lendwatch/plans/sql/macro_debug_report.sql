-- Per series: rows, parsed date range, completeness and rows in 2018 Q1.
WITH s AS (
    SELECT 'UNRATE' AS series, observation_date, UNRATE AS v FROM unrate
    UNION ALL SELECT 'CPALTT01USM657N', observation_date, CPALTT01USM657N FROM cpaltt01usm657n
    UNION ALL SELECT 'DFF', observation_date, DFF FROM dff
),
p AS (
    SELECT series, v, CASE WHEN regexp_matches(observation_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
        THEN CAST(try_strptime(observation_date, '%Y-%m-%d') AS DATE) END AS d FROM s
)
SELECT series, count(*) AS "rows", min(d) AS min_date, max(d) AS max_date,
       round_even(100.0 * count(v) / count(*), 2) AS completeness_pct,
       count(*) FILTER (WHERE d BETWEEN DATE '2018-01-01' AND DATE '2018-03-31') AS window_rows
FROM p GROUP BY series
