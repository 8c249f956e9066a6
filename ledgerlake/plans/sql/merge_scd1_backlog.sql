SELECT id,
       CASE WHEN id NOT IN (SELECT id FROM landed_transfer) THEN 'untouched'
            WHEN NOT is_message THEN 'stale'
            WHEN is_deleted THEN 'deleted'
            WHEN id IN (SELECT id FROM bronze_transfer WHERE cdc_timestamp IS NOT NULL)
            THEN 'updated' ELSE 'inserted' END AS merge_action,
       txn_time, amount, status, is_deleted
FROM latest_transfer
