SELECT id AS account_id,
       balance * CASE currency_code
           WHEN 'VND' THEN 0.000038 WHEN 'EUR' THEN 1.1257 WHEN 'JPY' THEN 0.0063
           WHEN 'GBP' THEN 1.3255 WHEN 'AUD' THEN 0.6547 WHEN 'CAD' THEN 0.7181
           WHEN 'CHF' THEN 1.0957 WHEN 'CNY' THEN 0.1346 WHEN 'SGD' THEN 0.7440
           WHEN 'THB' THEN 0.0284 WHEN 'KRW' THEN 0.0007 ELSE 1 END AS usd_balance,
       CASE WHEN usd_balance >= 200000 THEN 'Diamond' WHEN usd_balance >= 50000 THEN 'Platinum'
            WHEN usd_balance >= 10000 THEN 'Gold' WHEN usd_balance >= 2000 THEN 'Silver'
            WHEN usd_balance >= 0 THEN 'Standard' END AS tier,
       account_level, coalesce(tier != account_level, false) AS level_differs
FROM current_account
