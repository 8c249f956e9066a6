SELECT mart, mart_date, count(*) AS row_count, sum(measure) AS control_total
FROM (
    SELECT 'daily_financial_performance' AS mart, report_date AS mart_date,
           total_amount_vnd AS measure
    FROM mart_daily_financial
    UNION ALL SELECT 'loan_risk_snapshot', snapshot_date, total_outstanding_vnd FROM mart_loan_risk
    UNION ALL SELECT 'daily_security_summary', report_date, total_login FROM mart_security
    UNION ALL SELECT 'merchant_consumption_analysis', report_date, total_spend_raw FROM mart_merchant
    UNION ALL SELECT 'customer_360', report_date, total_balance_vnd FROM mart_customer_360
)
GROUP BY ALL
