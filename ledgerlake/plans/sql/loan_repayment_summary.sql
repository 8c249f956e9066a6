SELECT l.id AS loan_id, l.status, count(p.id) AS payment_count,
       count(*) FILTER (p.late_days > 0) AS late_count, coalesce(sum(p.amount), 0) AS total_paid,
       max(p.late_days) AS max_late_days, max(p.payment_date) AS last_payment_time,
       abs(l.amount - l.remaining_balance - total_paid) <= 0.005 AS is_reconciled
FROM current_loan_account l LEFT JOIN current_loan_payment p ON p.loan_id = l.id
GROUP BY l.id, l.status, l.amount, l.remaining_balance
