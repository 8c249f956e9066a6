SELECT table_name, (content ->> 'cdc_offset')::bigint AS cdc_offset,
       coalesce(content ->> 'id', content ->> 'code') AS record_key,
       content ->> 'cdc_operation' AS cdc_operation,
       (content ->> 'cdc_timestamp')::bigint AS cdc_timestamp,
       len(list_filter(json_type(content, '$.*'), lambda kind: kind = 'NULL'))::int AS null_fields
FROM (
    SELECT 'branch' AS table_name, to_json(t) AS content FROM landed_branch t
    UNION ALL SELECT 'currency', to_json(t) FROM landed_currency t
    UNION ALL SELECT 'channel', to_json(t) FROM landed_channel t
    UNION ALL SELECT 'merchant', to_json(t) FROM landed_merchant t
    UNION ALL SELECT 'device', to_json(t) FROM landed_device t
    UNION ALL SELECT 'person', to_json(t) FROM landed_person t
    UNION ALL SELECT 'account', to_json(t) FROM landed_account t
    UNION ALL SELECT 'loan_account', to_json(t) FROM landed_loan_account t
    UNION ALL SELECT 'exchange_rate', to_json(t) FROM landed_exchange_rate t
    UNION ALL SELECT 'transfer', to_json(t) FROM landed_transfer t
    UNION ALL SELECT 'sign_in', to_json(t) FROM landed_sign_in t
    UNION ALL SELECT 'loan_payment', to_json(t) FROM landed_loan_payment t
)
