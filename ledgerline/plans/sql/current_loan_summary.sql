WITH {history_loans},
cur AS (
    SELECT md5(coalesce(CAST(customer_id AS VARCHAR), '_null_key_part_')) AS customer_id, loan_id, loan_amount,
           CASE WHEN lower(status) LIKE '%active%' THEN 'active' WHEN lower(status) LIKE '%paid%' THEN 'paid'
                WHEN lower(status) LIKE '%defaulted%' THEN 'defaulted' ELSE 'other' END AS s
    FROM history_loans WHERE valid_to IS NULL
)
SELECT customer_id, count(DISTINCT loan_id) AS total_loans,
       count(DISTINCT CASE WHEN s = 'active' THEN loan_id END) AS total_loans_active,
       count(DISTINCT CASE WHEN s = 'paid' THEN loan_id END) AS total_loans_paid,
       count(DISTINCT CASE WHEN s = 'defaulted' THEN loan_id END) AS total_loans_defaulted,
       CAST(coalesce(sum(CASE WHEN s = 'active' THEN loan_amount END), 0) AS DECIMAL(28,2)) AS total_active_loan_amount
FROM cur GROUP BY customer_id
