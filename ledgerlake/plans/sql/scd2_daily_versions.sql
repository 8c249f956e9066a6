SELECT id, effective_time, end_time, end_time IS NULL AS is_current, balance, account_level
FROM (
    SELECT * REPLACE (lead(effective_time) OVER (PARTITION BY id ORDER BY effective_time) AS end_time)
    FROM changes_account
    WHERE changes_account.end_time::date IS DISTINCT FROM effective_time::date
)
WHERE NOT is_deleted
