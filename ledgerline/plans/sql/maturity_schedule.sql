WITH {history_loans}
SELECT CAST(date_trunc('month', end_date) AS DATE) AS month, count(*) AS loans,
       CAST(sum(loan_amount) AS DECIMAL(28,2)) AS amount
FROM history_loans
WHERE valid_to IS NULL AND lower(status) LIKE '%active%' AND end_date > DATE '2024-01-31'
GROUP BY 1
