SELECT table_name, column_name, code, count(*) AS row_count
FROM (
    SELECT 'account' AS table_name, 'currency_code' AS column_name, currency_code AS code
    FROM current_account
    UNION ALL SELECT 'loan_account', 'currency_code', currency_code FROM current_loan_account
    UNION ALL SELECT 'transfer', 'currency_code', currency_code FROM current_transfer
    UNION ALL SELECT 'exchange_rate', 'from_currency', from_currency FROM current_exchange_rate
    UNION ALL SELECT 'exchange_rate', 'to_currency', to_currency FROM current_exchange_rate
)
ANTI JOIN current_currency USING (code)
WHERE code IS NOT NULL
GROUP BY ALL
