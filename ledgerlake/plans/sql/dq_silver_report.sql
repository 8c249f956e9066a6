SELECT table_name, count(key) AS row_count, count(DISTINCT key) AS key_count,
       count(*) FILTER (is_live) AS current_rows,
       coalesce(array_to_string(list_transform(
           list_sort(list(DISTINCT {'id': id, 'key': key}))[1:5], lambda one: one.key), ','), '')
           AS first_keys
FROM (SELECT table_name FROM bronze_columns UNION SELECT 'currency')
LEFT JOIN silver_rows USING (table_name)
GROUP BY table_name
