-- Customer change history: a row opens a version when its created_at is
-- later than every created_at the key carried in earlier loads.
history_customers AS (
    SELECT customer_id, first_name, last_name, email, created_at, loaded_at,
           created_at AS valid_from,
           lead(created_at) OVER (PARTITION BY customer_id ORDER BY loaded_at) AS valid_to
    FROM (
        SELECT *, max(created_at) OVER (PARTITION BY customer_id ORDER BY loaded_at
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
        FROM (SELECT DISTINCT * FROM customers WHERE customer_id IS NOT NULL)
    )
    WHERE created_at IS NOT NULL AND (prev_max IS NULL OR created_at > prev_max)
)
