SELECT mart, row_count, coalesce(mart_total, 0)::bigint AS mart_total, source_total,
       coalesce(mart_total, 0) = source_total AS is_balanced
FROM (
    SELECT 'daily_financial_performance' AS mart, count(*) AS row_count,
           sum(total_transactions) AS mart_total,
           (SELECT count(amount) FROM successful_transfers) AS source_total
    FROM mart_daily_financial
    UNION ALL
    SELECT 'loan_risk_snapshot', count(*), sum(total_loans),
           (SELECT count(*) FROM current_loan_account)
    FROM mart_loan_risk
    UNION ALL
    SELECT 'daily_security_summary', count(*), sum(total_login),
           (SELECT count(*) FROM current_sign_in)
    FROM mart_security
    UNION ALL
    SELECT 'merchant_consumption_analysis', count(*), sum(total_transactions),
           (SELECT count(merchant_id) FROM successful_transfers)
    FROM mart_merchant
    UNION ALL
    SELECT 'customer_360', count(*), count(*), (SELECT count(*) FROM current_person)
    FROM mart_customer_360
)
