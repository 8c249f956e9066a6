SELECT :run_date AS snapshot_date, b.city AS branch_city, l.currency_code, l.status,
       CASE l.status WHEN 'DEFAULT' THEN 'High Risk' WHEN 'CLOSED' THEN 'No Risk'
                     ELSE 'Standard' END AS risk_category,
       count(*) AS total_loans, sum(l.amount) AS total_funded_amount,
       sum(l.remaining_balance) AS total_outstanding_balance,
       sum(l.amount - l.remaining_balance) AS total_repaid_amount,
       sum(l.funded) AS total_funded_amount_vnd, sum(l.outstanding) AS total_outstanding_vnd,
       sum(l.funded - l.outstanding) AS total_repaid_amount_vnd,
       avg(l.interest_rate) AS avg_interest_rate
FROM converted_loans l
LEFT JOIN current_account a ON a.id = l.account_id
LEFT JOIN current_branch b ON b.id = a.branch_id
GROUP BY ALL
