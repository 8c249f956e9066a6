SELECT *, rank() OVER (PARTITION BY table_name, column_name ORDER BY row_count DESC)::int
              AS frequency_rank
FROM (
    SELECT table_name, column_name, raw_value, count(*) AS row_count
    FROM (
        SELECT 'person' AS table_name, 'gender' AS column_name, gender AS raw_value
        FROM bronze_person
        UNION ALL SELECT 'account', 'account_type', account_type FROM bronze_account
        UNION ALL SELECT 'account', 'currency_code', currency_code FROM bronze_account
        UNION ALL SELECT 'account', 'account_level', account_level FROM bronze_account
        UNION ALL SELECT 'loan_account', 'status', status FROM bronze_loan_account
    )
    GROUP BY ALL
)
