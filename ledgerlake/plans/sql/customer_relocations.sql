SELECT a.city AS from_city, b.city AS to_city, count(*) AS move_count,
       count(DISTINCT a.id) AS customer_count, max(b.effective_time) AS last_move_time
FROM versions_person a JOIN versions_person b ON b.id = a.id AND b.effective_time = a.end_time
WHERE a.city != b.city AND a.city NOT IN ('', 'Unknown') AND b.city NOT IN ('', 'Unknown')
GROUP BY ALL
