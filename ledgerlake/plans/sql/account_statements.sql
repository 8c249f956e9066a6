SELECT id AS transfer_id, side, account_id, date_trunc('month', txn_time)::date AS month_start,
       currency_code, row_number() OVER so_far AS line_number, txn_time, amount,
       sum(CASE WHEN side = 'debit' THEN amount ELSE 0 END) OVER so_far AS running_debits,
       sum(CASE WHEN side = 'credit' THEN amount ELSE 0 END) OVER so_far AS running_credits
FROM (
    SELECT *, 'debit' AS side, from_account_id AS account_id FROM current_transfer
    UNION ALL
    SELECT *, 'credit', to_account_id FROM current_transfer
)
WHERE status = 'SUCCESS' AND amount IS NOT NULL AND txn_time IS NOT NULL AND account_id IS NOT NULL
WINDOW so_far AS (
    PARTITION BY account_id, date_trunc('month', txn_time), currency_code
    ORDER BY txn_time, id, side DESC
)
