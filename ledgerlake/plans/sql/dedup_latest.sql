SELECT * FROM bronze_account
WHERE id IS NOT NULL AND cdc_timestamp IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY cdc_timestamp DESC, cdc_offset DESC) = 1
