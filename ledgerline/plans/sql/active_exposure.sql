WITH {history_loans}
SELECT md5(coalesce(CAST(customer_id AS VARCHAR), '_null_key_part_')) AS customer_id,
       CAST(coalesce(sum(CASE WHEN lower(status) LIKE '%active%' THEN loan_amount END), 0) AS DECIMAL(28,2)) AS total_active_loan_amount
FROM history_loans GROUP BY 1
