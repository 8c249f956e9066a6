SELECT t.report_date, m.name AS merchant_name, m.category, p.city AS customer_city, p.gender,
       CASE WHEN p.id IS NULL THEN NULL
            WHEN p.birthday IS NULL THEN 'Unknown'
            WHEN year(:run_date) - year(p.birthday) < 25 THEN 'Gen Z (<25)'
            WHEN year(:run_date) - year(p.birthday) < 40 THEN 'Millennials (25-40)'
            WHEN year(:run_date) - year(p.birthday) < 60 THEN 'Gen X (40-60)'
            ELSE 'Boomers (>60)' END AS age_group,
       count(*) AS total_transactions, sum(t.amount) AS total_spend_raw
FROM successful_transfers t
LEFT JOIN current_merchant m ON m.id = t.merchant_id
LEFT JOIN current_account a ON a.id = t.from_account_id
LEFT JOIN current_person p ON p.id = a.owner_id
WHERE t.merchant_id IS NOT NULL
GROUP BY ALL
