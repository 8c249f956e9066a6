WITH debuts AS (
    SELECT account_id, device_id, min(sign_in_time) AS debut_time
    FROM current_sign_in
    WHERE status = 'SUCCESS' AND device_id IS NOT NULL
    GROUP BY account_id, device_id
    QUALIFY debut_time > min(debut_time) OVER (PARTITION BY account_id)
)
SELECT t.id AS transfer_id, d.account_id, t.txn_time, t.amount, t.currency_code, d.device_id,
       d.debut_time
FROM successful_transfers t
JOIN debuts d ON d.account_id = t.from_account_id
    AND t.txn_time BETWEEN d.debut_time AND d.debut_time + INTERVAL 30 MINUTES
QUALIFY row_number() OVER (PARTITION BY t.id ORDER BY d.debut_time DESC, d.device_id DESC) = 1
