SELECT a.id AS transfer_id, a.src AS account_id, a.txn_time, count(*) AS trip_count,
       min(c.txn_time) AS returned_at
FROM payment_edges a
JOIN payment_edges b ON b.src = a.dst
    AND b.txn_time > a.txn_time AND b.txn_time < a.txn_time + INTERVAL 24 HOURS
JOIN payment_edges c ON c.src = b.dst AND c.dst = a.src
    AND c.txn_time > b.txn_time AND c.txn_time <= a.txn_time + INTERVAL 24 HOURS
WHERE a.src != a.dst AND b.src != b.dst AND c.src != c.dst
GROUP BY ALL
