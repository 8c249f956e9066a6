SELECT person_id, name, city, net_worth, last_login_ts, 1e8 - net_worth AS gap_to_gold_vnd
FROM mart_customer_360
WHERE segment = 'Standard' AND net_worth >= 5e7 AND last_login_ts >= '2025-06-01'
