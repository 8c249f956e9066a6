WITH RECURSIVE uses AS (
    SELECT DISTINCT s.account_id, s.device_id
    FROM current_sign_in s JOIN devices_by_id d ON d.id = s.device_id
    WHERE s.status = 'SUCCESS' AND NOT d.is_trusted
), links AS (
    SELECT DISTINCT a.account_id, b.account_id AS other
    FROM uses a JOIN uses b ON a.device_id = b.device_id AND a.account_id != b.account_id
), reach AS (
    SELECT * FROM links
    UNION SELECT r.account_id, l.other FROM reach r JOIN links l ON l.account_id = r.other
)
SELECT account_id, min(other) AS ring_id, count(*) AS ring_size FROM reach GROUP BY ALL
