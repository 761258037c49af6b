WITH copies AS (
    SELECT 'customers' AS source, loaded_at, customer_id AS k, count(*) AS n, false AS null_ref, false AS unknown
    FROM customers GROUP BY customer_id, first_name, last_name, email, created_at, loaded_at
    UNION ALL
    SELECT 'loan_applications', loaded_at, application_id, count(*), customer_id IS NULL,
           NOT (coalesce(lower(status), '') LIKE '%pending%' OR coalesce(lower(status), '') LIKE '%approved%'
                OR coalesce(lower(status), '') LIKE '%rejected%')
    FROM loan_applications GROUP BY application_id, customer_id, application_date, loan_amount_requested, status, updated_at, loaded_at
    UNION ALL
    SELECT 'loans', loaded_at, loan_id, count(*), application_id IS NULL OR customer_id IS NULL,
           NOT (coalesce(lower(status), '') LIKE '%active%' OR coalesce(lower(status), '') LIKE '%paid%'
                OR coalesce(lower(status), '') LIKE '%defaulted%')
    FROM loans GROUP BY loan_id, application_id, customer_id, loan_amount, interest_rate, start_date, end_date, status, loaded_at
    UNION ALL
    SELECT 'payments', loaded_at, payment_id, count(*), loan_id IS NULL OR customer_id IS NULL,
           NOT (coalesce(lower(payment_type), '') LIKE '%scheduled%' OR coalesce(lower(payment_type), '') LIKE '%prepayment%')
    FROM payments GROUP BY payment_id, loan_id, customer_id, payment_amount, payment_date, payment_type, loaded_at
)
SELECT source, loaded_at, CAST(sum(n) AS BIGINT) AS rows, CAST(sum(n - 1) AS BIGINT) AS duplicate_rows,
       count(DISTINCT k) AS keys,
       CAST(sum(CASE WHEN null_ref THEN n ELSE 0 END) AS BIGINT) AS null_refs,
       CAST(sum(CASE WHEN unknown THEN n ELSE 0 END) AS BIGINT) AS unknown_labels
FROM copies GROUP BY source, loaded_at
