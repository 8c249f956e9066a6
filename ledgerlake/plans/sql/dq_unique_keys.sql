SELECT table_name, key_value, count(*) AS id_count, min(id) AS min_id, max(id) AS max_id
FROM (
    SELECT * FROM (
        SELECT 'channel' AS table_name, channel_code AS key_value, id, COLUMNS('^cdc_')
        FROM bronze_channel
        UNION ALL SELECT 'device', device_fingerprint, id, COLUMNS('^cdc_') FROM bronze_device
        UNION ALL
        SELECT 'exchange_rate',
               from_currency || '|' || to_currency || '|' || (DATE '1970-01-01' + effective_date),
               id, COLUMNS('^cdc_')
        FROM bronze_exchange_rate
    )
    WHERE id IS NOT NULL AND cdc_timestamp IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY table_name, id ORDER BY cdc_timestamp DESC, cdc_offset DESC) = 1
)
WHERE cdc_operation IS DISTINCT FROM 'd' AND key_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
