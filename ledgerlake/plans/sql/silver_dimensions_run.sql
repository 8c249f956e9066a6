SELECT * FROM silver_loads
WHERE table_name NOT IN ('transfer', 'loan_payment', 'exchange_rate', 'sign_in')
