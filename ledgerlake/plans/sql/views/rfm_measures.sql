SELECT a.owner_id, (:run_date - max(t.report_date))::int AS recency_days, count(*) AS frequency,
       coalesce(sum(t.amount_vnd), 0) AS monetary_vnd
FROM successful_transfers t JOIN current_account a ON a.id = t.from_account_id
WHERE t.report_date <= :run_date AND a.owner_id IS NOT NULL
GROUP BY ALL
