WITH days AS (
    SELECT day, day + INTERVAL 1 DAY AS midnight
    FROM (VALUES (DATE '2025-04-30'), (DATE '2025-05-31'), (DATE '2025-06-30')) d(day)
), loans AS (
    SELECT * FROM days JOIN versions_loan_account
        ON effective_time < midnight AND coalesce(end_time >= midnight, true)
), accounts AS (
    SELECT * FROM days JOIN versions_account
        ON effective_time < midnight AND coalesce(end_time >= midnight, true)
), branches AS (
    SELECT * FROM days JOIN versions_branch
        ON effective_time < midnight AND coalesce(end_time >= midnight, true)
)
SELECT l.day AS snapshot_date, b.city AS branch_city, l.currency_code, l.status,
       CASE l.status WHEN 'DEFAULT' THEN 'High Risk' WHEN 'CLOSED' THEN 'No Risk'
                     ELSE 'Standard' END AS risk_category,
       count(*) AS total_loans, sum(l.amount) AS total_funded_amount,
       sum(l.remaining_balance) AS total_outstanding_balance,
       sum(l.amount - l.remaining_balance) AS total_repaid_amount,
       sum(l.amount * coalesce(r.rate, 1)) AS total_funded_amount_vnd,
       sum(l.remaining_balance * coalesce(r.rate, 1)) AS total_outstanding_vnd,
       sum((l.amount - l.remaining_balance) * coalesce(r.rate, 1)) AS total_repaid_amount_vnd,
       avg(l.interest_rate) AS avg_interest_rate
FROM loans l
LEFT JOIN accounts a ON a.id = l.account_id AND a.day = l.day
LEFT JOIN branches b ON b.id = a.branch_id AND b.day = l.day
LEFT JOIN day_rates r ON r.currency_code = l.currency_code AND r.day = l.day
GROUP BY ALL
