SELECT currency_code, count(*) AS row_count, min(abs(balance)) AS min_balance,
       max(abs(balance)) AS max_balance, avg(abs(balance)) AS avg_balance,
       stddev_samp(abs(balance)) AS stddev_balance
FROM bronze_account
GROUP BY ALL
