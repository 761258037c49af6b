WITH {history_payments}
SELECT * FROM history_payments
