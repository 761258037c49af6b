WITH {history_customers}, {history_loan_applications}, {history_loans}, {history_payments}, {fact_payments},
dc AS (
    SELECT md5(coalesce(CAST(customer_id AS VARCHAR), '_null_key_part_') || '-' ||
               coalesce(strftime(valid_from, '%Y-%m-%d %H:%M:%S.%f'), '_null_key_part_')) AS id,
           md5(coalesce(CAST(customer_id AS VARCHAR), '_null_key_part_')) AS natural_id,
           CAST(customer_id AS VARCHAR) AS number
    FROM history_customers
),
da AS (
    SELECT md5(coalesce(CAST(application_id AS VARCHAR), '_null_key_part_') || '-' ||
               coalesce(strftime(valid_from, '%Y-%m-%d %H:%M:%S.%f'), '_null_key_part_')) AS id,
           md5(coalesce(CAST(application_id AS VARCHAR), '_null_key_part_')) AS natural_id,
           CAST(application_id AS VARCHAR) AS number,
           CASE WHEN lower(status) LIKE '%pending%' THEN 'pending' WHEN lower(status) LIKE '%approved%' THEN 'approved'
                WHEN lower(status) LIKE '%rejected%' THEN 'rejected' ELSE 'other loan application status' END AS label
    FROM history_loan_applications
),
dl AS (
    SELECT md5(coalesce(CAST(loan_id AS VARCHAR), '_null_key_part_') || '-' ||
               coalesce(strftime(valid_from, '%Y-%m-%d %H:%M:%S.%f'), '_null_key_part_')) AS id,
           md5(coalesce(CAST(loan_id AS VARCHAR), '_null_key_part_')) AS natural_id,
           CAST(loan_id AS VARCHAR) AS number,
           CASE WHEN lower(status) LIKE '%active%' THEN 'active' WHEN lower(status) LIKE '%paid%' THEN 'paid'
                WHEN lower(status) LIKE '%defaulted%' THEN 'defaulted' ELSE 'other loan status' END AS label
    FROM history_loans
),
results AS (
    SELECT 'dim_customer' AS model, 'customer_scd2_id' AS column_name, 'unique' AS test,
           (SELECT count(*) FROM (SELECT id FROM dc WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS failures
    UNION ALL SELECT 'dim_customer', 'customer_scd2_id', 'not_null', (SELECT count(*) FROM dc WHERE id IS NULL)
    UNION ALL SELECT 'dim_customer', 'customer_id', 'not_null', (SELECT count(*) FROM dc WHERE natural_id IS NULL)
    UNION ALL SELECT 'dim_customer', 'source_customer_number', 'not_null', (SELECT count(*) FROM dc WHERE number IS NULL)
    UNION ALL SELECT 'dim_loan_application', 'loan_application_scd2_id', 'unique',
           (SELECT count(*) FROM (SELECT id FROM da WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))
    UNION ALL SELECT 'dim_loan_application', 'loan_application_scd2_id', 'not_null', (SELECT count(*) FROM da WHERE id IS NULL)
    UNION ALL SELECT 'dim_loan_application', 'application_id', 'not_null', (SELECT count(*) FROM da WHERE natural_id IS NULL)
    UNION ALL SELECT 'dim_loan_application', 'source_application_number', 'not_null', (SELECT count(*) FROM da WHERE number IS NULL)
    UNION ALL SELECT 'dim_loan_application', 'application_status', 'accepted_values',
           (SELECT count(DISTINCT label) FROM da WHERE label NOT IN ('pending', 'approved', 'rejected'))
    UNION ALL SELECT 'dim_loan', 'loan_scd2_id', 'unique',
           (SELECT count(*) FROM (SELECT id FROM dl WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))
    UNION ALL SELECT 'dim_loan', 'loan_scd2_id', 'not_null', (SELECT count(*) FROM dl WHERE id IS NULL)
    UNION ALL SELECT 'dim_loan', 'loan_id', 'not_null', (SELECT count(*) FROM dl WHERE natural_id IS NULL)
    UNION ALL SELECT 'dim_loan', 'source_approved_loan_number', 'not_null', (SELECT count(*) FROM dl WHERE number IS NULL)
    UNION ALL SELECT 'dim_loan', 'loan_status', 'accepted_values',
           (SELECT count(DISTINCT label) FROM dl WHERE label NOT IN ('active', 'paid', 'defaulted'))
    UNION ALL SELECT 'fct_payment', 'payment_id', 'not_null', (SELECT count(*) FROM fact WHERE payment_id IS NULL)
    UNION ALL SELECT 'fct_payment', 'source_payment_number', 'not_null',
           (SELECT count(*) FROM fact WHERE source_payment_number IS NULL)
    UNION ALL SELECT 'fct_payment', 'payment_type', 'accepted_values',
           (SELECT count(DISTINCT lower(payment_type)) FROM fact WHERE lower(payment_type) NOT IN ('scheduled', 'prepayment'))
)
SELECT model, column_name, test, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM results
