SELECT id, name, gender, birthday, country, city, is_blocked, create_time, update_time,
       effective_time, end_time, is_current
FROM versions_person
