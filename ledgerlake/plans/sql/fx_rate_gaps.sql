WITH unquoted AS (
    SELECT t.report_date, t.currency_code, count(*) AS transfer_count, sum(t.amount) AS total_amount
    FROM successful_transfers t
    ANTI JOIN day_rates r ON r.currency_code = t.currency_code AND r.day = t.report_date
    WHERE t.amount IS NOT NULL AND t.currency_code IS DISTINCT FROM 'VND'
    GROUP BY ALL
)
SELECT *, total_amount * (last_known_rate - 1) AS understated_vnd
FROM (
    SELECT *, (SELECT arg_max(r.rate, r.day) FROM day_rates r
               WHERE r.currency_code = u.currency_code AND r.day < u.report_date) AS last_known_rate
    FROM unquoted u
)
