WITH counts AS (
    SELECT c.id AS channel_id, c.day, count(t.id) AS y
    FROM (SELECT id, unnest(range(91)) AS day FROM current_channel) c
    LEFT JOIN successful_transfers t
        ON t.channel_id = c.id AND t.report_date - DATE '2025-04-01' = c.day
    GROUP BY ALL
)
SELECT channel_id, DATE '2025-07-01' + min(day)::int AS forecast_date,
       greatest(0, avg(y) + (91 + min(day) - avg(day))
           * sum(regr_sxy(y, day)) OVER (PARTITION BY channel_id)
           / sum(regr_sxx(y, day)) OVER (PARTITION BY channel_id)) AS forecast_count
FROM counts
GROUP BY channel_id, day % 7
