WITH attempts AS (
    SELECT *, count(*) FILTER (status = 'SUCCESS') OVER (
        PARTITION BY account_id ORDER BY sign_in_time DESC, id DESC) AS successes_ahead
    FROM current_sign_in
    WHERE account_id IS NOT NULL AND sign_in_time IS NOT NULL AND status IS NOT NULL
)
SELECT first(id ORDER BY sign_in_time, id) AS first_sign_in_id, account_id,
       count(*) FILTER (status != 'SUCCESS') AS failure_count, min(sign_in_time) AS started_at,
       max(sign_in_time) FILTER (status != 'SUCCESS') AS ended_at,
       max(sign_in_time) FILTER (status = 'SUCCESS') AS success_at
FROM attempts
GROUP BY account_id, successes_ahead
HAVING failure_count >= 5
