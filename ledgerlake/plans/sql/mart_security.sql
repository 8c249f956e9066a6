SELECT sign_in_time::date AS report_date, seen_in AS location_city, device_model,
       count(*) AS total_login, count(*) FILTER (is_failed) AS total_failed_logins,
       count(*) FILTER (is_untrusted_device) AS total_untrusted_device_logins,
       count(*) FILTER (is_strange_location) AS total_strange_loc_logins
FROM flagged_sign_ins
GROUP BY ALL
