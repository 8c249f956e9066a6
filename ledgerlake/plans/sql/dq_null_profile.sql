SELECT table_name, column_name, count(content) AS row_count,
       count(content) - count(content ->> column_name) AS null_count
FROM bronze_columns LEFT JOIN bronze_rows USING (table_name)
GROUP BY ALL
