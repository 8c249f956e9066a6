SELECT 'branch' AS table_name, to_json(t) AS content FROM bronze_branch t
UNION ALL SELECT 'channel', to_json(t) FROM bronze_channel t
UNION ALL SELECT 'merchant', to_json(t) FROM bronze_merchant t
UNION ALL SELECT 'device', to_json(t) FROM bronze_device t
UNION ALL SELECT 'person', to_json(t) FROM bronze_person t
UNION ALL SELECT 'account', to_json(t) FROM bronze_account t
UNION ALL SELECT 'loan_account', to_json(t) FROM bronze_loan_account t
UNION ALL SELECT 'exchange_rate', to_json(t) FROM bronze_exchange_rate t
UNION ALL SELECT 'transfer', to_json(t) FROM bronze_transfer t
UNION ALL SELECT 'sign_in', to_json(t) FROM bronze_sign_in t
UNION ALL SELECT 'loan_payment', to_json(t) FROM bronze_loan_payment t
