SELECT id, account_id, currency_code, amount, interest_rate, term_months, start_date, end_date,
       status, remaining_balance, effective_time, end_time, is_current
FROM versions_loan_account
