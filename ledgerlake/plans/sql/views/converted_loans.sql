SELECT l.*, l.amount * coalesce(r.rate, 1) AS funded,
       l.remaining_balance * coalesce(r.rate, 1) AS outstanding
FROM current_loan_account l
LEFT JOIN day_rates r ON r.currency_code = l.currency_code AND r.day = :run_date
