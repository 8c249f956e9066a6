SELECT from_currency, to_currency, DATE '1970-01-01' + r.effective_date AS effective_date,
       abs(rate) AS rate, id AS source_id
FROM bronze_exchange_rate r
WHERE cdc_operation IS DISTINCT FROM 'd' AND cdc_timestamp IS NOT NULL
  AND from_currency IS NOT NULL AND to_currency IS NOT NULL AND r.effective_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY from_currency, to_currency, r.effective_date
    ORDER BY cdc_timestamp DESC, cdc_offset DESC) = 1
