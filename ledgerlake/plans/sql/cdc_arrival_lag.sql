SELECT table_name, epoch_ms(epoch_ms(msg_time))::date AS arrival_date, count(*) AS message_count,
       count(*) FILTER (epoch_ms(msg_time) - ts_ms > 60000) AS late_messages,
       avg(epoch_ms(msg_time) - ts_ms) / 1000 AS mean_lag_seconds,
       max(epoch_ms(msg_time) - ts_ms) / 1000 AS max_lag_seconds
FROM screened_messages
WHERE reason IS NULL
GROUP BY ALL
