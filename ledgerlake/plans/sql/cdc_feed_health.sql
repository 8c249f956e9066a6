WITH messages AS (
    SELECT DISTINCT table_name, (content ->> 'cdc_offset')::bigint AS position,
           (content ->> 'id')::bigint AS id, (content ->> 'cdc_timestamp')::bigint AS changed,
           content ->> 'cdc_operation' AS operation
    FROM bronze_rows
), usable AS (
    SELECT table_name, position,
           changed < max(changed) OVER (PARTITION BY table_name, id ORDER BY position) AS overtaken,
           count(*) FILTER (operation IN ('r', 'c')) OVER (PARTITION BY table_name, id) AS creations
    FROM messages WHERE id IS NOT NULL AND changed IS NOT NULL
)
SELECT table_name, count(position) AS message_count,
       coalesce(max(position) - min(position) + 1 - count(position), 0) AS missing_offsets,
       count(position) - count(creations) AS unusable_rows,
       count(*) FILTER (overtaken) AS out_of_order_rows,
       count(DISTINCT id) FILTER (creations = 0) AS headless_ids
FROM (SELECT DISTINCT table_name FROM bronze_columns)
LEFT JOIN messages USING (table_name)
LEFT JOIN usable USING (table_name, position)
GROUP BY table_name
