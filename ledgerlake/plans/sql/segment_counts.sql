SELECT segment, count(*) AS customer_count,
       customer_count / sum(customer_count) OVER () AS customer_share,
       sum(total_balance_vnd) AS total_balance_vnd, sum(total_debt_vnd) AS total_debt_vnd
FROM mart_customer_360
GROUP BY segment
