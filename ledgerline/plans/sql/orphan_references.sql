WITH refs AS (
    SELECT 'loan_applications' AS child, CAST(application_id AS VARCHAR) AS child_key, 'customer_id' AS ref_column,
           customer_id AS ref_value FROM loan_applications
    UNION SELECT 'loans', CAST(loan_id AS VARCHAR), 'customer_id', customer_id FROM loans
    UNION SELECT 'payments', payment_id, 'customer_id', customer_id FROM payments
    UNION SELECT 'loans', CAST(loan_id AS VARCHAR), 'application_id', application_id FROM loans
    UNION SELECT 'payments', payment_id, 'loan_id', loan_id FROM payments
)
SELECT DISTINCT child, child_key, ref_column, ref_value FROM refs r
WHERE ref_value IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM customers c WHERE r.ref_column = 'customer_id' AND c.customer_id = r.ref_value
    UNION ALL SELECT 1 FROM loan_applications a WHERE r.ref_column = 'application_id' AND a.application_id = r.ref_value
    UNION ALL SELECT 1 FROM loans l WHERE r.ref_column = 'loan_id' AND l.loan_id = r.ref_value
)
