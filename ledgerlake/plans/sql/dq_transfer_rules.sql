SELECT id AS transfer_id, rule_name, status, txn_time, from_account_id, amount
FROM (
    SELECT *, unnest([
        CASE (to_account_id IS NULL)::int + (merchant_id IS NULL)::int
            WHEN 2 THEN 'no_payee' WHEN 0 THEN 'two_payees' END,
        CASE WHEN from_account_id = to_account_id THEN 'pays_itself' END,
        CASE WHEN coalesce(amount, 0) = 0 THEN 'no_amount' END,
        CASE WHEN create_time < txn_time THEN 'booked_beforehand' END]) AS rule_name
    FROM current_transfer
)
WHERE rule_name IS NOT NULL
