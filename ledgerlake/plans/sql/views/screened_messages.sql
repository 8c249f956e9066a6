SELECT topic, table_name, msg_offset, msg_time, msg_value, payload, op, image,
       try_cast(payload ->> '$.ts_ms' AS bigint) AS ts_ms,
       CASE
           WHEN json_type(message) IS DISTINCT FROM 'OBJECT' THEN 'not_json'
           WHEN json_type(payload) IS DISTINCT FROM 'OBJECT' THEN 'no_payload'
           WHEN coalesce(op, '') NOT IN ('r', 'c', 'u', 'd') THEN 'bad_op'
           WHEN coalesce(json_type(payload, '$.ts_ms'), '') NOT LIKE '%BIGINT' THEN 'no_time'
           WHEN table_name = 'currency'
               THEN CASE WHEN json_type(image, '$.code') IS DISTINCT FROM 'VARCHAR' THEN 'no_key' END
           WHEN coalesce(json_type(image, '$.id'), '') NOT LIKE '%BIGINT' THEN 'no_key'
       END AS reason
FROM (
    SELECT *, substr(topic, 15) AS table_name,
           CASE WHEN json_valid(msg_value) THEN msg_value::json END AS message,
           json_extract(message, '$.payload') AS payload,
           json_extract_string(payload, '$.op') AS op,
           json_extract(payload, CASE WHEN op = 'd' THEN '$.before' ELSE '$.after' END) AS image
    FROM cdc_messages
    WHERE msg_value IS NOT NULL AND starts_with(topic, 'ledger.public.')
)
WHERE table_name IN (
    'person', 'account', 'loan_account', 'device', 'branch', 'currency', 'channel', 'merchant',
    'transfer', 'loan_payment', 'exchange_rate', 'sign_in'
)
