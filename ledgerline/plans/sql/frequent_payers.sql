WITH {history_payments},
cur AS (SELECT customer_id FROM history_payments WHERE valid_to IS NULL AND customer_id IS NOT NULL)
SELECT customer_id, count(*) AS payments
FROM cur GROUP BY customer_id
HAVING count(*) > 0.01 * (SELECT count(*) FROM cur)
