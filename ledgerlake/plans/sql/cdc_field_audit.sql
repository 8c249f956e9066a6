WITH fields AS (
    SELECT table_name, msg_offset, column_name, (image ->> 'id')::bigint AS record_id,
           epoch_ms(ts_ms) AS changed_at, side,
           json_extract(payload, '$.' || side || '.' || column_name) AS sent,
           CASE WHEN data_type = 'VARCHAR' THEN sent ->> '$'
                WHEN data_type = 'DOUBLE' AND json_type(sent) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                    THEN printf('%.2f', sent::double)
                WHEN data_type = 'BOOLEAN' AND json_type(sent) = 'BOOLEAN' THEN sent ->> '$'
                WHEN data_type IN ('INTEGER', 'BIGINT') AND json_type(sent) LIKE '%BIGINT'
                    THEN sent ->> '$'
           END AS value
    FROM (
        SELECT *, unnest(['before', 'after']) AS side FROM screened_messages
        WHERE reason IS NULL AND op = 'u' AND json_type(payload, '$.before') = 'OBJECT'
          AND table_name IN ('person', 'account', 'loan_account', 'transfer')
    )
    JOIN bronze_columns USING (table_name)
    WHERE NOT starts_with(column_name, 'cdc_')
)
SELECT table_name, msg_offset, column_name, record_id, changed_at,
       max(value) FILTER (side = 'before') AS old_value,
       max(value) FILTER (side = 'after') AS new_value
FROM fields
GROUP BY ALL
HAVING old_value IS DISTINCT FROM new_value
