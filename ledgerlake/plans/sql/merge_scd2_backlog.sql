SELECT id, effective_time, end_time, is_current, owner_id, account_type, balance
FROM versions_account
