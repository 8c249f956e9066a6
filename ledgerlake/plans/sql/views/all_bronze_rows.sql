SELECT 'person' AS table_name, cdc_offset, cdc_timestamp, [unpack(COLUMNS(*)::text)] AS row_values
FROM bronze_person
UNION ALL
SELECT 'account', cdc_offset, cdc_timestamp, [unpack(COLUMNS(*)::text)]
FROM bronze_account
UNION ALL
SELECT 'loan_account', cdc_offset, cdc_timestamp, [unpack(COLUMNS(*)::text)]
FROM bronze_loan_account
UNION ALL
SELECT 'device', cdc_offset, cdc_timestamp, [unpack(COLUMNS(*)::text)]
FROM bronze_device
UNION ALL
SELECT 'branch', cdc_offset, cdc_timestamp, [unpack(COLUMNS(*)::text)]
FROM bronze_branch
UNION ALL
SELECT 'channel', cdc_offset, cdc_timestamp, [unpack(COLUMNS(*)::text)]
FROM bronze_channel
UNION ALL
SELECT 'merchant', cdc_offset, cdc_timestamp, [unpack(COLUMNS(*)::text)]
FROM bronze_merchant
UNION ALL
SELECT 'transfer', cdc_offset, cdc_timestamp, [unpack(COLUMNS(*)::text)]
FROM bronze_transfer
UNION ALL
SELECT 'loan_payment', cdc_offset, cdc_timestamp, [unpack(COLUMNS(*)::text)]
FROM bronze_loan_payment
UNION ALL
SELECT 'exchange_rate', cdc_offset, cdc_timestamp, [unpack(COLUMNS(*)::text)]
FROM bronze_exchange_rate
UNION ALL
SELECT 'sign_in', cdc_offset, cdc_timestamp, [unpack(COLUMNS(*)::text)]
FROM bronze_sign_in
