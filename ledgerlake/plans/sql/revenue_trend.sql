WITH days AS (
    SELECT report_date, count(*) AS total_transactions, sum(amount_vnd) AS total_amount_vnd
    FROM successful_transfers
    WHERE amount IS NOT NULL AND txn_time IS NOT NULL
    GROUP BY ALL
)
SELECT d.*, p.total_amount_vnd AS previous_amount_vnd,
       d.total_amount_vnd / nullif(p.total_amount_vnd, 0) - 1 AS growth
FROM days d LEFT JOIN days p ON p.report_date = d.report_date - 1
