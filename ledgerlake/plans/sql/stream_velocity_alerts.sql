SELECT account_id, window_start, window_start + INTERVAL 60 MINUTES AS window_end,
       count(*) AS receipt_count
FROM (
    SELECT to_account_id AS account_id,
           time_bucket(INTERVAL 15 MINUTES, make_timestamp(txn_time))
               - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM (SELECT DISTINCT id, to_account_id, txn_time FROM bronze_transfer WHERE status = 'SUCCESS')
    WHERE id IS NOT NULL AND to_account_id IS NOT NULL AND txn_time IS NOT NULL
)
GROUP BY ALL
HAVING count(*) >= 5
