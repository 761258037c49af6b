WITH s AS (
    SELECT 'customers' AS source, max(created_at) AS latest_event_at, max(loaded_at) AS latest_loaded_at FROM customers
    UNION ALL SELECT 'loan_applications', max(updated_at), max(loaded_at) FROM loan_applications
    UNION ALL SELECT 'loans', max(CAST(start_date AS TIMESTAMP)), max(loaded_at) FROM loans
    UNION ALL SELECT 'payments', max(CAST(payment_date AS TIMESTAMP)), max(loaded_at) FROM payments
)
SELECT source, latest_event_at, latest_loaded_at,
       CAST(trunc((epoch_us(TIMESTAMP '2024-01-31 12:00:00') - epoch_us(latest_event_at)) / 1000000) AS BIGINT) AS age_seconds
FROM s
