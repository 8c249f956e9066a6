SELECT id, owner_id, branch_id, account_type, currency_code, balance, nickname, phone_number, email,
       create_time, update_time, is_blocked, account_level, effective_time, end_time, is_current
FROM versions_account
