WITH RECURSIVE sources AS (
    SELECT id FROM current_account WHERE is_blocked
), trails AS (
    SELECT dst, txn_time, 1 AS hops
    FROM payment_edges WHERE src IN (SELECT id FROM sources) AND txn_time IS NOT NULL
    UNION
    SELECT e.dst, e.txn_time, t.hops + 1
    FROM trails t JOIN payment_edges e ON e.src = t.dst AND e.txn_time > t.txn_time
    WHERE t.hops < 4
)
SELECT dst AS account_id, min(hops) AS hops, min(txn_time) AS reached_at
FROM trails
WHERE dst NOT IN (SELECT id FROM sources)
GROUP BY ALL
