SELECT account_id, min(sign_in_time) AS session_start, max(sign_in_time) AS last_attempt,
       count(*) AS attempt_count, count(*) FILTER (status != 'SUCCESS') AS failure_count
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY account_id ORDER BY sign_in_time) AS number
    FROM (
        SELECT *, sign_in_time - INTERVAL 30 MINUTES
                      > lag(sign_in_time) OVER (PARTITION BY account_id ORDER BY sign_in_time) AS opens
        FROM sign_in_attempts WHERE account_id IS NOT NULL
    )
)
GROUP BY account_id, number
