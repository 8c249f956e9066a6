SELECT id FROM changes_account WHERE owner_id IS NOT NULL
GROUP BY id
HAVING arg_max(owner_id, cdc_timestamp) IN (SELECT id FROM latest_person WHERE is_deleted)
