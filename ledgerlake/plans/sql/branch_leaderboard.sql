SELECT b.id AS branch_id, b.branch_name, b.city AS branch_city,
       count(t.amount) AS total_transactions, coalesce(sum(t.amount_vnd), 0) AS total_amount_vnd,
       dense_rank() OVER (ORDER BY total_amount_vnd DESC)::int AS volume_rank
FROM current_branch b
LEFT JOIN current_account a ON a.branch_id = b.id
LEFT JOIN successful_transfers t ON t.from_account_id = a.id
GROUP BY b.id, b.branch_name, b.city
