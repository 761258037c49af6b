WITH {history_customers}
SELECT * FROM history_customers
