SELECT t.id AS transfer_id, t.txn_time, t.from_account_id, a.effective_time AS version_time,
       a.owner_id, a.branch_id, a.account_level, a.balance
FROM current_transfer t
LEFT JOIN versions_account a ON a.id = t.from_account_id
    AND t.txn_time >= a.effective_time AND t.txn_time < coalesce(a.end_time, 'infinity')
