SELECT :run_date AS snapshot_date, count(*) AS total_loans,
       count(*) FILTER (status = 'DEFAULT') AS npl_loans,
       coalesce(sum(outstanding), 0) AS outstanding_vnd,
       coalesce(sum(outstanding) FILTER (status = 'DEFAULT'), 0) AS npl_outstanding_vnd,
       npl_outstanding_vnd / nullif(outstanding_vnd, 0) AS npl_ratio
FROM converted_loans
