SELECT id, account_id, device_id, sign_in_time, ip_address, location_city, status, is_deleted
FROM latest_sign_in
