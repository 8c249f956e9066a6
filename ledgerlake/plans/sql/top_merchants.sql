SELECT m.id AS merchant_id, m.category, m.name AS merchant_name,
       row_number() OVER (PARTITION BY m.category ORDER BY sum(t.amount_vnd) DESC, m.id)::int
           AS spend_rank,
       sum(t.amount_vnd) AS spend_vnd, count(DISTINCT t.from_account_id) AS payer_count
FROM successful_transfers t JOIN current_merchant m ON m.id = t.merchant_id
WHERE t.amount IS NOT NULL
GROUP BY m.id, m.category, m.name
QUALIFY spend_rank <= 10
