WITH {history_loans},
lab AS (
    SELECT loan_id, valid_from,
           CASE WHEN lower(status) LIKE '%active%' THEN 'Active' WHEN lower(status) LIKE '%paid%' THEN 'Paid'
                WHEN lower(status) LIKE '%defaulted%' THEN 'Defaulted' ELSE 'Other Loan Status' END AS label
    FROM history_loans
),
pairs AS (
    SELECT *, lag(label) OVER (PARTITION BY loan_id ORDER BY valid_from) AS prev FROM lab
)
SELECT CAST(date_trunc('month', valid_from) AS DATE) AS month, prev AS from_status, label AS to_status,
       count(*) AS transitions
FROM pairs WHERE prev IS NOT NULL AND prev <> label
GROUP BY 1, 2, 3
