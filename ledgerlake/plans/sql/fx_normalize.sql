SELECT t.id AS transfer_id, t.txn_time::date AS txn_date, t.currency_code, t.amount,
       NOT coalesce(t.currency_code = 'VND' OR r.day = txn_date, false) AS rate_missing,
       t.amount * if(rate_missing OR t.currency_code = 'VND', 1, r.rate) AS vnd_or_one,
       CASE WHEN NOT rate_missing THEN vnd_or_one END AS vnd_or_null,
       t.amount * if(t.currency_code = 'VND', 1, r.rate) AS vnd_last_known
FROM current_transfer t
LEFT JOIN day_rates r ON r.currency_code = t.currency_code AND r.day <= t.txn_time::date
QUALIFY row_number() OVER (PARTITION BY t.id ORDER BY r.day DESC) = 1
