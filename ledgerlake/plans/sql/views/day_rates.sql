SELECT * FROM (
    SELECT from_currency AS currency_code, effective_date AS day, rate
    FROM current_exchange_rate
    WHERE to_currency = 'VND' AND from_currency != 'VND' AND effective_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY from_currency, effective_date ORDER BY id DESC) = 1
)
WHERE rate IS NOT NULL
