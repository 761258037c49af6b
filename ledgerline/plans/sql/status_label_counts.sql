SELECT 'loan_applications' AS source, status AS raw_value,
       CASE WHEN lower(status) LIKE '%pending%' THEN 'Pending' WHEN lower(status) LIKE '%approved%' THEN 'Approved'
            WHEN lower(status) LIKE '%rejected%' THEN 'Rejected' ELSE 'Other Loan Application Status' END AS label,
       count(*) AS rows
FROM loan_applications GROUP BY status
UNION ALL
SELECT 'loans', status,
       CASE WHEN lower(status) LIKE '%active%' THEN 'Active' WHEN lower(status) LIKE '%paid%' THEN 'Paid'
            WHEN lower(status) LIKE '%defaulted%' THEN 'Defaulted' ELSE 'Other Loan Status' END,
       count(*)
FROM loans GROUP BY status
UNION ALL
SELECT 'payments', payment_type,
       CASE WHEN lower(payment_type) LIKE '%scheduled%' THEN 'Scheduled'
            WHEN lower(payment_type) LIKE '%prepayment%' THEN 'Prepayment' ELSE 'Other Loan Status' END,
       count(*)
FROM payments GROUP BY payment_type
