WITH {history_loans}, {history_payments}, {fact_payments}, {daily_measures}
SELECT time_slice, time_value, total_loans, total_loans_disbursed, total_loans_matured, total_loans_active,
       total_loans_paid, total_loans_defaulted, total_scheduled_payment_amount, total_prepayment_payment_amount,
       total_payment_amount,
       CAST(row_number() OVER (PARTITION BY time_slice ORDER BY time_value DESC) AS INTEGER) AS time_order,
       {{'created_by': 'ledgerline', 'updated_by': 'ledgerline', 'model_created_date': DATE '2024-01-01',
         'model_updated_date': DATE '2024-01-01'}} AS model_metadata,
       TIMESTAMP '2024-01-31 12:00:00' AS audit_updated_at, TIMESTAMP '2024-01-31 12:00:00' AS audit_created_at
FROM grains
