SELECT t.*, t.txn_time::date AS report_date, t.amount * coalesce(r.rate, 1) AS amount_vnd
FROM current_transfer t
LEFT JOIN day_rates r ON r.currency_code = t.currency_code AND r.day = t.txn_time::date
WHERE t.status = 'SUCCESS'
