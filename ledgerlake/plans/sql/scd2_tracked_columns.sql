WITH marked AS (
    SELECT *, {'owner': owner_id, 'branch': branch_id, 'level': account_level,
               'blocked': is_blocked, 'deleted': is_deleted} AS tracked,
           lag(tracked) OVER (PARTITION BY id ORDER BY effective_time) IS DISTINCT FROM tracked
               AS differs
    FROM changes_account
), numbered AS (
    SELECT *, sum(differs::int) OVER (PARTITION BY id ORDER BY effective_time) AS stretch
    FROM marked
)
SELECT id, min(effective_time) AS effective_time,
       CASE WHEN count(end_time) = count(*) THEN max(end_time) END AS end_time,
       count(numbered.end_time) < count(*) AS is_current,
       owner_id, branch_id, account_level, is_blocked, count(*) AS change_count
FROM numbered
WHERE NOT is_deleted
GROUP BY id, stretch, owner_id, branch_id, account_level, is_blocked
