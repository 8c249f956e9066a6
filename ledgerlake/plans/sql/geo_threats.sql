SELECT seen_in AS location_city, count(*) AS total_login,
       count(*) FILTER (is_failed) AS total_failed_logins,
       count(*) FILTER (is_untrusted_device) AS total_untrusted_device_logins,
       count(*) FILTER (is_strange_location) AS total_strange_loc_logins,
       total_failed_logins / total_login AS failure_rate,
       dense_rank() OVER (ORDER BY
           total_failed_logins + total_untrusted_device_logins + total_strange_loc_logins DESC
       )::int AS threat_rank
FROM flagged_sign_ins
GROUP BY seen_in
