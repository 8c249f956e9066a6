SELECT t.report_date, b.city AS branch_city, c.channel_code, t.currency_code,
       count(t.amount) AS total_transactions, sum(t.amount) AS total_amount_original,
       sum(t.amount_vnd) AS total_amount_vnd
FROM successful_transfers t
LEFT JOIN current_account a ON a.id = t.from_account_id
LEFT JOIN current_branch b ON b.id = a.branch_id
LEFT JOIN current_channel c ON c.id = t.channel_id
GROUP BY ALL
