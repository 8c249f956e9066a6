WITH assets AS (
    SELECT a.owner_id, sum(a.balance * coalesce(r.rate, 1)) AS balance, count(*) AS num_accounts
    FROM current_account a
    LEFT JOIN day_rates r ON r.currency_code = a.currency_code AND r.day = :run_date
    GROUP BY ALL
), debts AS (
    SELECT a.owner_id, sum(l.outstanding) AS debt, count(*) AS num_loans
    FROM converted_loans l JOIN current_account a ON a.id = l.account_id
    GROUP BY ALL
), logins AS (
    SELECT a.owner_id, max(s.sign_in_time) AS last_login_ts, count(s.sign_in_time) AS logins
    FROM current_sign_in s JOIN current_account a ON a.id = s.account_id
    GROUP BY ALL
)
SELECT p.id AS person_id, p.name, p.gender, p.birthday, p.city, p.is_blocked,
       coalesce(balance, 0) AS total_balance_vnd, num_accounts,
       coalesce(debt, 0) AS total_debt_vnd, num_loans, last_login_ts,
       logins.logins AS login_count_lifetime, (year(:run_date) - year(p.birthday))::int AS age,
       total_balance_vnd - total_debt_vnd AS net_worth,
       CASE WHEN p.is_blocked THEN 'Blocked'
            WHEN net_worth > 1e9 THEN 'VIP Diamond'
            WHEN net_worth > 1e8 THEN 'VIP Gold'
            WHEN net_worth < 0 THEN 'High Debt'
            ELSE 'Standard' END AS segment,
       :run_date AS report_date
FROM current_person p
LEFT JOIN assets ON assets.owner_id = p.id
LEFT JOIN debts ON debts.owner_id = p.id
LEFT JOIN logins ON logins.owner_id = p.id
