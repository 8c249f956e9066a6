SELECT s.id AS sign_in_id, s.account_id, a.owner_id, s.sign_in_time, d.device_model,
       title_case(s.location_city) AS seen_in,
       coalesce(s.status != 'SUCCESS', false) AS is_failed,
       coalesce(NOT d.is_trusted, false) AS is_untrusted_device,
       coalesce(seen_in != p.city AND p.city != 'Unknown', false) AS is_strange_location
FROM current_sign_in s
LEFT JOIN devices_by_id d ON d.id = s.device_id
LEFT JOIN current_account a ON a.id = s.account_id
LEFT JOIN current_person p ON p.id = a.owner_id
