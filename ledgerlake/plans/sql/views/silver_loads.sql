WITH fed AS (
    SELECT table_name, content FROM bronze_rows
    UNION ALL SELECT 'currency', to_json(t) FROM landed_currency t
), intake AS (
    SELECT table_name, count(*) AS rows_read,
           count(*) FILTER (
               (content ->> 'cdc_timestamp') IS NULL
               OR (content ->> CASE table_name WHEN 'device' THEN 'device_fingerprint'
                                               WHEN 'currency' THEN 'code' ELSE 'id' END) IS NULL
           ) AS rows_rejected
    FROM fed GROUP BY ALL
)
SELECT table_name, 'ok' AS status, coalesce(rows_read, 0) AS rows_read,
       coalesce(rows_rejected, 0) AS rows_rejected, row_count AS silver_rows,
       current_rows AS live_keys
FROM dq_silver_report LEFT JOIN intake USING (table_name)
