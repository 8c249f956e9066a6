SELECT CASE status WHEN 'DEFAULT' THEN 'High Risk' WHEN 'CLOSED' THEN 'No Risk'
                   ELSE 'Standard' END AS risk_category,
       count(*) AS total_loans, coalesce(sum(funded), 0) AS funded_vnd,
       coalesce(sum(outstanding), 0) AS outstanding_vnd,
       outstanding_vnd / nullif(sum(outstanding_vnd) OVER (), 0) AS outstanding_share
FROM converted_loans
GROUP BY risk_category
