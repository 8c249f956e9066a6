SELECT 'branch' AS table_name, id::varchar AS record_key, branch_name AS label, city AS detail,
       open_date, is_deleted
FROM latest_branch
UNION ALL SELECT 'channel', id, channel_code, description, NULL, is_deleted FROM latest_channel
UNION ALL SELECT 'merchant', id, name, category, NULL, is_deleted FROM latest_merchant
UNION ALL SELECT 'currency', code, name, NULL, NULL, is_deleted FROM latest_currency
