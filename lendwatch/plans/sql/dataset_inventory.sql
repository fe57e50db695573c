-- Rows and delivered columns of each raw input.
SELECT 'loan_book' AS dataset, (SELECT count(*) FROM loan_book) AS row_count,
       CAST((SELECT count(*) FROM duckdb_columns() WHERE table_name = 'loan_book') AS INTEGER) AS column_count
UNION ALL
SELECT 'complaint_log' AS dataset, (SELECT count(*) FROM complaint_log) AS row_count,
       CAST((SELECT count(*) FROM duckdb_columns() WHERE table_name = 'complaint_log') AS INTEGER) AS column_count
UNION ALL
SELECT 'unrate' AS dataset, (SELECT count(*) FROM unrate) AS row_count,
       CAST((SELECT count(*) FROM duckdb_columns() WHERE table_name = 'unrate') AS INTEGER) AS column_count
UNION ALL
SELECT 'cpaltt01usm657n' AS dataset, (SELECT count(*) FROM cpaltt01usm657n) AS row_count,
       CAST((SELECT count(*) FROM duckdb_columns() WHERE table_name = 'cpaltt01usm657n') AS INTEGER) AS column_count
UNION ALL
SELECT 'dff' AS dataset, (SELECT count(*) FROM dff) AS row_count,
       CAST((SELECT count(*) FROM duckdb_columns() WHERE table_name = 'dff') AS INTEGER) AS column_count
