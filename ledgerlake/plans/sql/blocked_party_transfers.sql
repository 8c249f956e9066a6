SELECT t.id AS transfer_id, t.side, t.account_id, a.owner_id, t.txn_time,
       coalesce(a.is_blocked, false) AS account_blocked,
       coalesce(p.is_blocked, false) AS owner_blocked
FROM (
    SELECT id, txn_time, unnest(['sender', 'receiver']) AS side,
           unnest([from_account_id, to_account_id]) AS account_id
    FROM current_transfer WHERE status = 'SUCCESS'
) t
JOIN versions_account a ON a.id = t.account_id
    AND t.txn_time >= a.effective_time AND t.txn_time < coalesce(a.end_time, 'infinity')
LEFT JOIN versions_person p ON p.id = a.owner_id
    AND t.txn_time >= p.effective_time AND t.txn_time < coalesce(p.end_time, 'infinity')
WHERE a.is_blocked OR p.is_blocked
