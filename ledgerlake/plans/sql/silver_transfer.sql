SELECT id, txn_time, create_time, from_account_id, to_account_id, merchant_id, amount,
       currency_code, channel_id, comment, status, is_deleted
FROM latest_transfer
