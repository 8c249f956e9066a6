SELECT DISTINCT id, account_id, device_id, make_timestamp(sign_in_time) AS sign_in_time, ip_address,
       location_city, status
FROM bronze_sign_in
WHERE cdc_operation IN ('c', 'r') AND id IS NOT NULL AND sign_in_time IS NOT NULL
