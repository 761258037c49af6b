WITH {history_payments}, {fact_payments}
SELECT payment_date,
       count(DISTINCT CASE WHEN payment_type = 'Scheduled' THEN customer_id END) AS count_scheduled_payment_customer,
       count(DISTINCT CASE WHEN payment_type = 'Prepayment' THEN customer_id END) AS count_prepayment_payment_customer
FROM fact GROUP BY payment_date
