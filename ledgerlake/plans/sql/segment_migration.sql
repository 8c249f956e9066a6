WITH days AS (
    SELECT day, day + INTERVAL 1 DAY AS midnight
    FROM (VALUES (DATE '2025-04-30'), (:run_date)) d(day)
), persons AS (
    SELECT * FROM days JOIN versions_person
        ON effective_time < midnight AND coalesce(end_time >= midnight, true)
), accounts AS (
    SELECT * FROM days JOIN versions_account
        ON effective_time < midnight AND coalesce(end_time >= midnight, true)
), loans AS (
    SELECT * FROM days JOIN versions_loan_account
        ON effective_time < midnight AND coalesce(end_time >= midnight, true)
), worth AS (
    SELECT day, owner_id AS id, sum(amount * coalesce(rate, 1)) AS net_worth
    FROM (
        SELECT day, owner_id, currency_code, balance AS amount FROM accounts
        UNION ALL
        SELECT l.day, a.owner_id, l.currency_code, -l.remaining_balance
        FROM loans l JOIN accounts a ON a.id = l.account_id AND a.day = l.day
    )
    LEFT JOIN day_rates USING (currency_code, day)
    GROUP BY ALL
), segments AS (
    SELECT day, id,
           CASE WHEN is_blocked THEN 'Blocked' WHEN net_worth > 1e9 THEN 'VIP Diamond'
                WHEN net_worth > 1e8 THEN 'VIP Gold' WHEN net_worth < 0 THEN 'High Debt'
                ELSE 'Standard' END AS segment
    FROM persons LEFT JOIN worth USING (day, id)
)
SELECT from_segment, to_segment, count(*) AS customer_count
FROM (
    SELECT max(segment) FILTER (day < :run_date) AS from_segment,
           max(segment) FILTER (day = :run_date) AS to_segment
    FROM segments GROUP BY id
)
GROUP BY ALL
