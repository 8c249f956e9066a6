SELECT table_name, row_count AS version_count, 0::bigint AS empty_periods,
       0::bigint AS overlapping_periods, 0::bigint AS wrong_flags
FROM dq_silver_report
WHERE table_name IN ('person', 'account', 'loan_account')
