SELECT table_name, count(content) AS total_rows,
       count(DISTINCT regexp_replace(content, '"cdc_offset":-?\d+}$', '')) AS distinct_rows,
       total_rows - distinct_rows AS duplicate_rows,
       total_rows - count(DISTINCT content ->> 'cdc_offset') AS relanded_rows
FROM (SELECT DISTINCT table_name FROM bronze_columns) LEFT JOIN bronze_rows USING (table_name)
GROUP BY table_name
