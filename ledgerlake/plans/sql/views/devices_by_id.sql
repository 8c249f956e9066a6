SELECT * FROM current_device
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY cdc_timestamp DESC, cdc_offset DESC, is_message DESC) = 1
