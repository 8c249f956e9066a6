WITH declared AS (
    SELECT * FROM bronze_columns WHERE NOT starts_with(column_name, 'cdc_')
    UNION ALL VALUES ('currency', 'code', 'VARCHAR'), ('currency', 'name', 'VARCHAR')
), sent AS (
    SELECT * FROM screened_messages WHERE reason IS NULL AND op != 'd'
), findings AS (
    SELECT table_name, column_name, 'unknown' AS drift, msg_offset
    FROM (SELECT *, unnest(json_keys(image)) AS column_name FROM sent)
    ANTI JOIN declared USING (table_name, column_name)
    UNION ALL
    SELECT table_name, column_name,
           CASE WHEN NOT list_contains(json_keys(image), column_name) THEN 'missing'
                WHEN data_type IN ('INTEGER', 'BIGINT', 'DOUBLE') AND json_type(image, column_name)
                    NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL') THEN 'mistyped' END,
           msg_offset
    FROM sent JOIN declared USING (table_name)
)
SELECT table_name, column_name AS field_name, drift, count(*) AS message_count,
       min(msg_offset) AS first_offset
FROM findings
WHERE drift IS NOT NULL
GROUP BY ALL
