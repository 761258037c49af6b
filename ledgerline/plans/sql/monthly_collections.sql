WITH {history_payments},
cur AS (
    SELECT *, CASE WHEN lower(payment_type) LIKE '%scheduled%' THEN 'Scheduled'
                   WHEN lower(payment_type) LIKE '%prepayment%' THEN 'Prepayment' ELSE 'Other Loan Status' END AS label
    FROM history_payments WHERE valid_to IS NULL
)
SELECT CAST(date_trunc('month', payment_date) AS DATE) AS month,
       CAST(coalesce(sum(CASE WHEN label = 'Scheduled' THEN payment_amount END), 0) AS DECIMAL(28,2)) AS scheduled_amount,
       CAST(coalesce(sum(CASE WHEN label = 'Prepayment' THEN payment_amount END), 0) AS DECIMAL(28,2)) AS prepayment_amount,
       CAST(coalesce(sum(CASE WHEN label NOT IN ('Scheduled', 'Prepayment') THEN payment_amount END), 0) AS DECIMAL(28,2)) AS other_amount,
       CAST(coalesce(sum(payment_amount), 0) AS DECIMAL(28,2)) AS total_amount,
       count(*) AS payments, count(DISTINCT customer_id) AS payers
FROM cur GROUP BY 1
