WITH cells AS (
    SELECT 'person' AS table_name, id IN (SELECT id FROM latest_person WHERE is_deleted) AS is_erased,
           [name, gender, birthday::text, country, city] AS personal
    FROM bronze_person
    UNION ALL
    SELECT 'account', id IN (FROM erased_accounts), [nickname, phone_number, email]
    FROM bronze_account
    UNION ALL
    SELECT 'sign_in', account_id IN (FROM erased_accounts), [ip_address, location_city]
    FROM bronze_sign_in
    UNION ALL
    SELECT 'transfer',
           from_account_id IN (FROM erased_accounts) OR to_account_id IN (FROM erased_accounts),
           [comment]
    FROM bronze_transfer
), listed AS (
    SELECT table_name, unnest(names) AS column_name, generate_subscripts(names, 1) AS place
    FROM (VALUES ('person', ['name', 'gender', 'birthday', 'country', 'city']),
                 ('account', ['nickname', 'phone_number', 'email']),
                 ('sign_in', ['ip_address', 'location_city']),
                 ('transfer', ['comment'])) AS personal_columns (table_name, names)
)
SELECT table_name, column_name, count(personal) AS row_count,
       count(personal[place]) FILTER (is_erased) AS erased_values,
       count(personal[place]) FILTER (is_erased IS NOT TRUE) AS remaining_values
FROM listed LEFT JOIN cells USING (table_name)
GROUP BY ALL
