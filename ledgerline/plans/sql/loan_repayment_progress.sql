WITH {history_loans}, {history_payments},
paid AS (
    SELECT loan_id, sum(payment_amount) AS paid_amount, count(*) AS payments, max(payment_date) AS last_payment_date
    FROM history_payments WHERE valid_to IS NULL AND loan_id IS NOT NULL GROUP BY loan_id
)
SELECT l.loan_id, l.customer_id, l.loan_amount,
       CAST(coalesce(p.paid_amount, 0) AS DECIMAL(28,2)) AS paid_amount,
       CAST(coalesce(p.payments, 0) AS BIGINT) AS payments, p.last_payment_date,
       CASE WHEN l.loan_amount <> 0 THEN CAST(coalesce(p.paid_amount, 0) AS DOUBLE) / CAST(l.loan_amount AS DOUBLE) END AS paid_ratio
FROM (SELECT * FROM history_loans WHERE valid_to IS NULL) l LEFT JOIN paid p USING (loan_id)
