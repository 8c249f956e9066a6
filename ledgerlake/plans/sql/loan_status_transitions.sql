SELECT date_trunc('month', b.effective_time)::date AS month_start, a.status AS from_status,
       b.status AS to_status, count(*) AS transition_count, count(DISTINCT a.id) AS loan_count
FROM versions_loan_account a
JOIN versions_loan_account b ON b.id = a.id AND b.effective_time = a.end_time
WHERE a.status IS DISTINCT FROM b.status
GROUP BY ALL
