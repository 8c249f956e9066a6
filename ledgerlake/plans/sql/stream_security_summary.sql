SELECT date_trunc('hour', s.sign_in_time) AS hour_start,
       title_case(s.location_city) AS location_city, count(*) AS total_login,
       count(*) FILTER (s.status != 'SUCCESS') AS total_failed_logins,
       count(*) FILTER (NOT d.is_trusted) AS total_untrusted_device_logins
FROM sign_in_attempts s LEFT JOIN devices_by_id d ON d.id = s.device_id
GROUP BY ALL
