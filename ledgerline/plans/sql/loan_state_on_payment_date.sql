WITH {history_payments}, {history_loans}
SELECT p.payment_id, p.loan_id, p.payment_date, p.payment_amount,
       CASE WHEN l.loan_id IS NULL THEN NULL
            WHEN lower(l.status) LIKE '%active%' THEN 'Active' WHEN lower(l.status) LIKE '%paid%' THEN 'Paid'
            WHEN lower(l.status) LIKE '%defaulted%' THEN 'Defaulted' ELSE 'Other Loan Status' END AS loan_status,
       l.interest_rate
FROM (SELECT * FROM history_payments WHERE valid_to IS NULL) p
LEFT JOIN history_loans l
  ON l.loan_id = p.loan_id AND l.valid_from <= CAST(p.payment_date AS TIMESTAMP)
 AND (l.valid_to IS NULL OR CAST(p.payment_date AS TIMESTAMP) < l.valid_to)
