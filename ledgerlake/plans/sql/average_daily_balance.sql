SELECT id AS account_id, date_trunc('month', midnight - INTERVAL 1 DAY)::date AS month_start,
       count(*)::int AS day_count, avg(balance) AS avg_balance, min(balance) AS min_balance,
       max(balance) AS max_balance
FROM generate_series(TIMESTAMP '2025-04-02', TIMESTAMP '2025-07-01', INTERVAL 1 DAY) d(midnight)
JOIN versions_account ON effective_time < midnight AND coalesce(end_time, 'infinity') >= midnight
WHERE balance IS NOT NULL
GROUP BY ALL
