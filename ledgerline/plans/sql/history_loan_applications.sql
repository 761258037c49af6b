-- Application change history, versioned on updated_at.
history_loan_applications AS (
    SELECT application_id, customer_id, application_date, loan_amount_requested, status, updated_at, loaded_at,
           updated_at AS valid_from,
           lead(updated_at) OVER (PARTITION BY application_id ORDER BY loaded_at) AS valid_to
    FROM (
        SELECT *, max(updated_at) OVER (PARTITION BY application_id ORDER BY loaded_at
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
        FROM (SELECT DISTINCT * FROM loan_applications WHERE application_id IS NOT NULL)
    )
    WHERE updated_at IS NOT NULL AND (prev_max IS NULL OR updated_at > prev_max)
)
