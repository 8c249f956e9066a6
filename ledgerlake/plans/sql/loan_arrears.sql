SELECT CASE WHEN unpaid <= 30 THEN '0-30' WHEN unpaid <= 60 THEN '31-60'
            WHEN unpaid <= 90 THEN '61-90' WHEN unpaid > 90 THEN '91+' ELSE 'Unknown'
       END AS days_unpaid,
       count(*) AS total_loans, coalesce(sum(outstanding), 0) AS outstanding_vnd,
       outstanding_vnd / nullif(sum(outstanding_vnd) OVER (), 0) AS outstanding_share
FROM (
    SELECT outstanding, :run_date - coalesce(
        (SELECT max(payment_date)::date FROM current_loan_payment p
         WHERE p.loan_id = l.id AND payment_date::date <= :run_date), start_date) AS unpaid
    FROM converted_loans l WHERE status = 'ACTIVE'
)
GROUP BY days_unpaid
