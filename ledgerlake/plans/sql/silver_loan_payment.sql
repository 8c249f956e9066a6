SELECT id, loan_id, amount, payment_date, late_days, is_deleted FROM latest_loan_payment
