-- Payment change history, versioned on payment_date (as midnight).
history_payments AS (
    SELECT payment_id, loan_id, customer_id, payment_amount, payment_date, payment_type, loaded_at,
           CAST(payment_date AS TIMESTAMP) AS valid_from,
           CAST(lead(payment_date) OVER (PARTITION BY payment_id ORDER BY loaded_at) AS TIMESTAMP) AS valid_to
    FROM (
        SELECT *, max(payment_date) OVER (PARTITION BY payment_id ORDER BY loaded_at
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
        FROM (SELECT DISTINCT * FROM payments WHERE payment_id IS NOT NULL)
    )
    WHERE payment_date IS NOT NULL AND (prev_max IS NULL OR payment_date > prev_max)
)
