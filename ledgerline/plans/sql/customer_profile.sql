WITH {history_customers}, {history_loan_applications}, {history_loans}, {history_payments}, {fact_payments},
hashed_loans AS (
    SELECT md5(coalesce(CAST(customer_id AS VARCHAR), '_null_key_part_')) AS customer_id, loan_id,
           CASE WHEN lower(status) LIKE '%active%' THEN 'active' WHEN lower(status) LIKE '%paid%' THEN 'paid'
                WHEN lower(status) LIKE '%defaulted%' THEN 'defaulted' ELSE 'other' END AS s
    FROM history_loans
),
loans AS (
    SELECT customer_id, count(DISTINCT loan_id) AS total_loans,
           count(DISTINCT CASE WHEN s = 'active' THEN loan_id END) AS total_loans_active,
           count(DISTINCT CASE WHEN s = 'paid' THEN loan_id END) AS total_loans_paid,
           count(DISTINCT CASE WHEN s = 'defaulted' THEN loan_id END) AS total_loans_defaulted
    FROM hashed_loans GROUP BY customer_id
),
apps AS (
    SELECT md5(coalesce(CAST(customer_id AS VARCHAR), '_null_key_part_')) AS customer_id,
           max(application_date) AS last_application_date, count(*) AS loan_application_count
    FROM history_loan_applications WHERE valid_to IS NULL GROUP BY 1
),
last_pay AS (
    SELECT customer_id, payment_date AS last_payment_date, payment_type AS last_payment_type,
           payment_amount AS last_payment_amount
    FROM (SELECT *, row_number() OVER (PARTITION BY customer_id
                                       ORDER BY payment_date DESC, source_payment_number DESC) AS rn FROM fact)
    WHERE rn = 1
),
base AS (
    SELECT md5(coalesce(CAST(customer_id AS VARCHAR), '_null_key_part_')) AS customer_id,
           email, first_name, last_name
    FROM history_customers WHERE valid_to IS NULL
)
SELECT base.customer_id, email, first_name, last_name, last_application_date, loan_application_count,
       total_loans, total_loans_active, total_loans_paid, total_loans_defaulted,
       last_payment_date, last_payment_type, last_payment_amount,
       {{'created_by': 'ledgerline', 'updated_by': 'ledgerline', 'model_created_date': DATE '2024-01-01',
         'model_updated_date': DATE '2024-01-01'}} AS model_metadata,
       TIMESTAMP '2024-01-31 12:00:00' AS audit_updated_at, TIMESTAMP '2024-01-31 12:00:00' AS audit_created_at
FROM base
LEFT JOIN apps ON apps.customer_id = base.customer_id
LEFT JOIN loans ON loans.customer_id = base.customer_id
LEFT JOIN last_pay ON last_pay.customer_id = base.customer_id
