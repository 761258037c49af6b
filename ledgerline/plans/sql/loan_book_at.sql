WITH {history_loans}
SELECT loan_id, customer_id, loan_amount, interest_rate, start_date, end_date,
       CASE WHEN lower(status) LIKE '%active%' THEN 'Active' WHEN lower(status) LIKE '%paid%' THEN 'Paid'
            WHEN lower(status) LIKE '%defaulted%' THEN 'Defaulted' ELSE 'Other Loan Status' END AS loan_status,
       valid_from
FROM history_loans
WHERE valid_from <= TIMESTAMP '2024-01-01 00:00:00'
  AND (valid_to IS NULL OR TIMESTAMP '2024-01-01 00:00:00' < valid_to)
