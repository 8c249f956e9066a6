SELECT DISTINCT cdc_offset, rule_name, id AS loan_id, status, amount, remaining_balance,
       DATE '1970-01-01' + start_date AS start_date, DATE '1970-01-01' + end_date AS end_date
FROM (
    SELECT *, 'remaining_over_amount' AS rule_name
    FROM bronze_loan_account WHERE remaining_balance > amount
    UNION ALL SELECT *, 'closed_with_balance'
    FROM bronze_loan_account WHERE status = 'CLOSED' AND remaining_balance > 0
    UNION ALL SELECT *, 'start_after_end' FROM bronze_loan_account WHERE start_date > end_date
)
