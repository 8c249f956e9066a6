WITH pointers AS (
    SELECT 'account' AS child_table, *
    FROM (UNPIVOT (SELECT owner_id, branch_id FROM current_account) ON COLUMNS(*))
    UNION ALL SELECT 'loan_account', 'account_id', account_id FROM current_loan_account
    UNION ALL SELECT 'transfer', * FROM (UNPIVOT (
        SELECT from_account_id, to_account_id, merchant_id, channel_id FROM current_transfer
    ) ON COLUMNS(*))
    UNION ALL SELECT 'sign_in', *
    FROM (UNPIVOT (SELECT account_id, device_id FROM current_sign_in) ON COLUMNS(*))
    UNION ALL SELECT 'loan_payment', 'loan_id', loan_id FROM current_loan_payment
), parents AS (
    SELECT table_name, id FROM silver_rows WHERE is_live
    UNION SELECT 'device', id FROM current_device
)
SELECT k.child_table, k.child_column, count(value) AS checked_rows,
       count(value) FILTER (parents.id IS NULL) AS orphan_rows,
       count(DISTINCT value) FILTER (parents.id IS NULL) AS orphan_values
FROM (VALUES
    ('account', 'owner_id', 'person'), ('account', 'branch_id', 'branch'),
    ('loan_account', 'account_id', 'account'), ('transfer', 'from_account_id', 'account'),
    ('transfer', 'to_account_id', 'account'), ('transfer', 'merchant_id', 'merchant'),
    ('transfer', 'channel_id', 'channel'), ('sign_in', 'account_id', 'account'),
    ('sign_in', 'device_id', 'device'), ('loan_payment', 'loan_id', 'loan_account')
) k(child_table, child_column, parent)
LEFT JOIN pointers ON pointers.child_table = k.child_table AND pointers.name = k.child_column
LEFT JOIN parents ON parents.table_name = k.parent AND parents.id = pointers.value
GROUP BY ALL
