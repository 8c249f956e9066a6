SELECT category,
       coalesce(sum(total_spend_raw) FILTER (age_group LIKE 'Gen Z%'), 0) AS gen_z,
       coalesce(sum(total_spend_raw) FILTER (age_group LIKE 'Millennials%'), 0) AS millennials,
       coalesce(sum(total_spend_raw) FILTER (age_group LIKE 'Gen X%'), 0) AS gen_x,
       coalesce(sum(total_spend_raw) FILTER (age_group LIKE 'Boomers%'), 0) AS boomers,
       coalesce(sum(total_spend_raw) FILTER (coalesce(age_group, 'Unknown') = 'Unknown'), 0)
           AS unknown_age
FROM mart_merchant
GROUP BY ALL
