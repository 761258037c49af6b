WITH events AS (
    SELECT 'customers' AS source, loaded_at, created_at AS event_at FROM (SELECT DISTINCT * FROM customers)
    UNION ALL SELECT 'loan_applications', loaded_at, updated_at FROM (SELECT DISTINCT * FROM loan_applications)
    UNION ALL SELECT 'loans', loaded_at, CAST(start_date AS TIMESTAMP) FROM (SELECT DISTINCT * FROM loans)
    UNION ALL SELECT 'payments', loaded_at, CAST(payment_date AS TIMESTAMP) FROM (SELECT DISTINCT * FROM payments)
)
SELECT source, loaded_at, count(*) AS rows, min(event_at) AS min_event_at, max(event_at) AS max_event_at,
       CAST(trunc((epoch_us(loaded_at) - epoch_us(max(event_at))) / 1000000) AS BIGINT) AS lag_seconds
FROM events GROUP BY source, loaded_at
