SELECT DISTINCT t.id AS transfer_id, t.from_account_id AS account_id,
       make_timestamp(t.txn_time) AS txn_time
FROM bronze_transfer t JOIN current_channel c ON c.id = t.channel_id
WHERE t.status = 'SUCCESS' AND c.channel_code IN ('MOBILE', 'ONLINE')
  AND t.id IS NOT NULL AND t.from_account_id IS NOT NULL AND t.txn_time IS NOT NULL
  AND NOT EXISTS (
      SELECT 1 FROM bronze_sign_in s
      WHERE s.status = 'SUCCESS' AND s.account_id = t.from_account_id
        AND s.sign_in_time BETWEEN t.txn_time - 3600000000 AND t.txn_time
  )
