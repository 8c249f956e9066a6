SELECT 'person' AS table_name, id, id::varchar AS key, is_current AS is_live FROM versions_person
UNION ALL SELECT 'account', id, id, is_current FROM versions_account
UNION ALL SELECT 'loan_account', id, id, is_current FROM versions_loan_account
UNION ALL SELECT 'device', NULL, device_fingerprint, NOT is_deleted FROM latest_device
UNION ALL SELECT 'branch', id, id, NOT is_deleted FROM latest_branch
UNION ALL SELECT 'currency', NULL, code, NOT is_deleted FROM latest_currency
UNION ALL SELECT 'channel', id, id, NOT is_deleted FROM latest_channel
UNION ALL SELECT 'merchant', id, id, NOT is_deleted FROM latest_merchant
UNION ALL SELECT 'transfer', id, id, NOT is_deleted FROM latest_transfer
UNION ALL SELECT 'loan_payment', id, id, NOT is_deleted FROM latest_loan_payment
UNION ALL SELECT 'exchange_rate', id, id, NOT is_deleted FROM latest_exchange_rate
UNION ALL SELECT 'sign_in', id, id, NOT is_deleted FROM latest_sign_in
