WITH {history_payments}, {history_customers}
SELECT p.payment_id, p.customer_id, p.payment_date, p.payment_amount, c.email, c.last_name,
       c.valid_from AS customer_valid_from
FROM (SELECT * FROM history_payments WHERE valid_to IS NULL) p
LEFT JOIN history_customers c
  ON c.customer_id = p.customer_id AND c.valid_from <= CAST(p.payment_date AS TIMESTAMP)
 AND (c.valid_to IS NULL OR CAST(p.payment_date AS TIMESTAMP) < c.valid_to)
