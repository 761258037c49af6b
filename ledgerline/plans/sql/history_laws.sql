WITH {history_customers}, {history_loan_applications}, {history_loans}, {history_payments},
h AS (
    SELECT 'customers' AS history, CAST(customer_id AS VARCHAR) AS natural_key, valid_from, valid_to FROM history_customers
    UNION ALL SELECT 'loan_applications', CAST(application_id AS VARCHAR), valid_from, valid_to FROM history_loan_applications
    UNION ALL SELECT 'loans', CAST(loan_id AS VARCHAR), valid_from, valid_to FROM history_loans
    UNION ALL SELECT 'payments', payment_id, valid_from, valid_to FROM history_payments
)
SELECT history, natural_key, 'two_open' AS rule FROM h WHERE valid_to IS NULL GROUP BY 1, 2 HAVING count(*) > 1
UNION
SELECT a.history, a.natural_key, 'overlap' FROM h a JOIN h b
  ON a.history = b.history AND a.natural_key = b.natural_key AND a.valid_from < b.valid_from
 AND (a.valid_to IS NULL OR b.valid_from < a.valid_to)
UNION
SELECT history, natural_key, 'empty_interval' FROM h WHERE valid_to <= valid_from
