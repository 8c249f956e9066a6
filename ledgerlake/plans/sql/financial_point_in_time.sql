SELECT txn_date AS report_date, branch_id, count(*) AS total_transactions,
       count(vnd_last_known) FILTER (rate_missing) AS carried_rate_count,
       count(*) - count(vnd_last_known) AS no_rate_count,
       coalesce(sum(vnd_last_known), 0) AS total_amount_vnd
FROM fx_normalize JOIN scd2_temporal_join USING (transfer_id)
WHERE amount IS NOT NULL AND txn_time IS NOT NULL
  AND transfer_id IN (SELECT id FROM successful_transfers)
GROUP BY ALL
