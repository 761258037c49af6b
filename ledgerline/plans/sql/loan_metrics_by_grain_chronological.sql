WITH {history_loans}, {history_payments}, {fact_payments}, {daily_measures}
SELECT time_slice, time_value, total_loans, total_loans_disbursed, total_loans_matured, total_loans_active,
       total_loans_paid, total_loans_defaulted, total_scheduled_payment_amount, total_prepayment_payment_amount,
       total_payment_amount,
       CAST(row_number() OVER (PARTITION BY time_slice ORDER BY period_start DESC) AS INTEGER) AS time_order
FROM grains
