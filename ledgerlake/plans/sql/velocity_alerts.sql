SELECT to_account_id AS account_id, count(*) AS alert_count, max(recent) AS peak_count,
       min(txn_time) AS first_alert_time, max(txn_time) AS last_alert_time
FROM (
    SELECT *, count(*) OVER (
        PARTITION BY to_account_id ORDER BY txn_time RANGE INTERVAL 60 MINUTES PRECEDING) AS recent
    FROM current_transfer
    WHERE status = 'SUCCESS' AND to_account_id IS NOT NULL AND txn_time IS NOT NULL
)
WHERE recent >= 5
GROUP BY ALL
