SELECT currency_code, sum(remaining_balance) AS total_debt, count(*) AS total_loans
FROM current_loan_account
GROUP BY ALL
