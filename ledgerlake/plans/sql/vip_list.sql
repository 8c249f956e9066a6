SELECT person_id, row_number() OVER (ORDER BY net_worth DESC, person_id)::int AS vip_rank,
       name, city, segment, num_accounts, net_worth
FROM mart_customer_360
WHERE segment LIKE 'VIP%'
QUALIFY vip_rank <= 100
