SELECT id, from_account_id AS src, to_account_id AS dst, txn_time
FROM current_transfer
WHERE status = 'SUCCESS' AND from_account_id IS NOT NULL AND to_account_id IS NOT NULL
