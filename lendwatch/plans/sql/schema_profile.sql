-- Delivered column names, positions and types of the raw inputs, flagging names that mention a date.
SELECT table_name AS dataset, column_name, CAST(column_index AS INTEGER) AS ordinal,
       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double' WHEN 'BIGINT' THEN 'bigint'
                      WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                      WHEN 'INTEGER' THEN 'int' WHEN 'DATE' THEN 'date' ELSE lower(data_type) END AS data_type,
       contains(lower(column_name), 'date') AS is_date_name
FROM duckdb_columns() WHERE table_name IN ('loan_book', 'complaint_log', 'unrate', 'cpaltt01usm657n', 'dff')
