SELECT c.channel_code, count(*) AS total_transactions, sum(t.amount_vnd) AS total_amount_vnd,
       total_transactions / sum(total_transactions) OVER () AS transaction_share,
       total_amount_vnd / nullif(sum(total_amount_vnd) OVER (), 0) AS amount_share
FROM successful_transfers t LEFT JOIN current_channel c ON c.id = t.channel_id
WHERE t.amount IS NOT NULL
GROUP BY c.channel_code
