SELECT substr(table_name, 8) AS table_name, column_name, data_type
FROM information_schema.columns
WHERE starts_with(table_name, 'bronze_')
