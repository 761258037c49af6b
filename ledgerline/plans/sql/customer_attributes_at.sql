WITH {history_customers}
SELECT customer_id, first_name, last_name, email, created_at, valid_from
FROM history_customers
WHERE valid_from <= TIMESTAMP '2023-07-01 00:00:00'
  AND (valid_to IS NULL OR TIMESTAMP '2023-07-01 00:00:00' < valid_to)
