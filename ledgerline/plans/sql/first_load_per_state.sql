SELECT application_id, customer_id, application_date, loan_amount_requested, status, updated_at, loaded_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY application_id, updated_at ORDER BY loaded_at) AS rn
    FROM loan_applications
)
WHERE rn = 1
