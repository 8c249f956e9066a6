WITH owners AS (
    SELECT * FROM versions_person
    WHERE effective_time <= '2025-05-15 12:00' AND coalesce(end_time > '2025-05-15 12:00', true)
)
SELECT a.id AS account_id, a.owner_id, a.currency_code, a.balance, a.effective_time,
       p.name AS owner_name, p.city AS owner_city
FROM versions_account a LEFT JOIN owners p ON p.id = a.owner_id
WHERE a.effective_time <= '2025-05-15 12:00' AND coalesce(a.end_time > '2025-05-15 12:00', true)
