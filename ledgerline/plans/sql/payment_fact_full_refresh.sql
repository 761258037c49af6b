WITH {history_payments}
SELECT md5(coalesce(CAST(payment_id AS VARCHAR), '_null_key_part_')) AS payment_id,
       payment_id AS source_payment_number,
       md5(coalesce(CAST(loan_id AS VARCHAR), '_null_key_part_')) AS loan_id,
       md5(coalesce(CAST(customer_id AS VARCHAR), '_null_key_part_')) AS customer_id,
       payment_amount, payment_date,
       CASE WHEN lower(payment_type) LIKE '%scheduled%' THEN 'Scheduled'
            WHEN lower(payment_type) LIKE '%prepayment%' THEN 'Prepayment' ELSE 'Other Loan Status' END AS payment_type,
       {{'created_by': 'ledgerline', 'updated_by': 'ledgerline', 'model_created_date': DATE '2024-01-01',
         'model_updated_date': DATE '2024-01-01'}} AS model_metadata,
       TIMESTAMP '2024-01-31 12:00:00' AS audit_updated_at, TIMESTAMP '2024-01-31 12:00:00' AS audit_created_at
FROM history_payments
WHERE valid_to IS NULL
