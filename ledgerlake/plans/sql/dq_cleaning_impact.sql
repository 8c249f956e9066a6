WITH person AS (
    SELECT unnest([
        ('name', raw.name, name), ('gender', raw.gender, gender),
        ('birthday', raw.birthday::varchar, birthday::varchar),
        ('country', raw.country, country), ('city', raw.city, city)]) AS trial
    FROM cleaned_person
), account AS (
    SELECT unnest([
        ('account_type', raw.account_type, account_type),
        ('phone_number', raw.phone_number, phone_number), ('email', raw.email, email),
        ('balance', (raw.balance + 0)::varchar, balance::varchar)]) AS trial
    FROM cleaned_account
)
SELECT table_name, trial[1] AS column_name,
       count(*) FILTER (trial[2] IS NOT DISTINCT FROM trial[3]) AS kept_rows,
       count(*) FILTER (trial[2] != trial[3]) AS changed_rows,
       count(*) FILTER (trial[2] IS NOT NULL AND trial[3] IS NULL) AS nulled_rows,
       count(*) FILTER (trial[2] IS NULL AND trial[3] IS NOT NULL) AS filled_rows
FROM (SELECT 'person' AS table_name, * FROM person UNION ALL SELECT 'account', * FROM account)
GROUP BY ALL
