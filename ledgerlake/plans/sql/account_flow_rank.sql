WITH RECURSIVE edges AS (
    SELECT * FROM payment_edges WHERE src != dst
), nodes AS (
    SELECT id, count(*) FILTER (NOT sends) AS in_count, count(*) FILTER (sends) AS out_count,
           count(*) OVER () AS n
    FROM (SELECT unnest([src, dst]) AS id, unnest([true, false]) AS sends FROM edges)
    GROUP BY id
), ranks AS (
    SELECT 0 AS step, id, 1 / n AS score FROM nodes
    UNION ALL
    SELECT r.step + 1, r.id,
           0.15 / n + 0.85 * (coalesce(received, 0) + sum(if(out_count = 0, score, 0)) OVER () / n)
    FROM ranks r JOIN nodes USING (id)
    LEFT JOIN (
        SELECT dst AS id, sum(score / out_count) AS received
        FROM ranks JOIN nodes USING (id) JOIN edges ON src = ranks.id
        GROUP BY dst
    ) USING (id)
    WHERE r.step < 10
)
SELECT id AS account_id, score, in_count, out_count
FROM ranks JOIN nodes USING (id)
WHERE step = 10
