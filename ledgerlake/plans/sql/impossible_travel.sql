SELECT id AS sign_in_id, account_id, lag(city) OVER visits AS from_city, city AS to_city,
       lag(sign_in_time) OVER visits AS left_at, sign_in_time AS arrived_at
FROM (SELECT *, title_case(location_city) AS city FROM current_sign_in)
WHERE status = 'SUCCESS' AND account_id IS NOT NULL AND sign_in_time IS NOT NULL
  AND city NOT IN ('', 'Unknown')
WINDOW visits AS (PARTITION BY account_id ORDER BY sign_in_time, id)
QUALIFY from_city != to_city AND arrived_at <= left_at + INTERVAL 30 MINUTES
