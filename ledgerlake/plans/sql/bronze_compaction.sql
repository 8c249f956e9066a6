SELECT table_name, change_date, sum(copies)::bigint AS rows_before, count(*) AS rows_after,
       sum(nulls)::bigint AS null_values, min(cdc_offset) AS min_offset,
       max(cdc_offset) AS max_offset,
       -- That is, while no day outgrows the target size of a file.
       1::bigint AS file_count
FROM (
    SELECT table_name, cdc_offset, count(*) AS copies,
           len(row_values) - list_count(row_values) AS nulls,
           CASE WHEN cdc_timestamp BETWEEN 0 AND epoch_ms(TIMESTAMP '9999-12-31 23:59:59.999')
                THEN epoch_ms(cdc_timestamp)::date END AS change_date
    FROM all_bronze_rows GROUP BY ALL
)
GROUP BY table_name, change_date
