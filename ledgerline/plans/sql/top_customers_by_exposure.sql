WITH {history_loans},
per AS (
    SELECT customer_id, count(*) AS active_loans, CAST(sum(loan_amount) AS DECIMAL(28,2)) AS exposure
    FROM history_loans WHERE valid_to IS NULL AND lower(status) LIKE '%active%' GROUP BY customer_id
)
SELECT CAST(rank AS INTEGER) AS rank, customer_id, active_loans, exposure FROM (
    SELECT row_number() OVER (ORDER BY exposure DESC NULLS LAST, customer_id) AS rank, * FROM per
) WHERE rank <= 100
