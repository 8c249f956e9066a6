SELECT txn_time::date AS report_date, (create_time::date - txn_time::date)::int AS lag_days,
       count(*) AS transfer_count,
       sum(transfer_count) OVER (PARTITION BY report_date ORDER BY lag_days NULLS LAST)
           / sum(transfer_count) OVER (PARTITION BY report_date) AS complete_share
FROM current_transfer
WHERE txn_time IS NOT NULL
GROUP BY report_date, lag_days
