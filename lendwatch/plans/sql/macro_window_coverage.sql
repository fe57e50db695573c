-- Macro observations dated 2018-01-01 to 2018-03-31.
WITH s AS (
    SELECT 'UNRATE' AS series, CASE WHEN regexp_matches(observation_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(observation_date, '%Y-%m-%d') AS DATE) END AS observation_date, UNRATE AS value FROM unrate
    UNION ALL SELECT 'CPALTT01USM657N', CASE WHEN regexp_matches(observation_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(observation_date, '%Y-%m-%d') AS DATE) END, CPALTT01USM657N FROM cpaltt01usm657n
    UNION ALL SELECT 'DFF', CASE WHEN regexp_matches(observation_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(observation_date, '%Y-%m-%d') AS DATE) END, DFF FROM dff
)
SELECT * FROM s WHERE observation_date BETWEEN DATE '2018-01-01' AND DATE '2018-03-31'
