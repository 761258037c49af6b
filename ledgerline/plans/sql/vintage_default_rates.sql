WITH {history_loans},
cur AS (
    SELECT *, CASE WHEN lower(status) LIKE '%active%' THEN 'Active' WHEN lower(status) LIKE '%paid%' THEN 'Paid'
                   WHEN lower(status) LIKE '%defaulted%' THEN 'Defaulted' ELSE 'Other Loan Status' END AS label
    FROM history_loans WHERE valid_to IS NULL
)
SELECT CAST(date_trunc('month', start_date) AS DATE) AS vintage, count(*) AS loans,
       CAST(sum(CASE WHEN label = 'Active' THEN 1 ELSE 0 END) AS BIGINT) AS active,
       CAST(sum(CASE WHEN label = 'Paid' THEN 1 ELSE 0 END) AS BIGINT) AS paid,
       CAST(sum(CASE WHEN label = 'Defaulted' THEN 1 ELSE 0 END) AS BIGINT) AS defaulted,
       CAST(sum(CASE WHEN label = 'Other Loan Status' THEN 1 ELSE 0 END) AS BIGINT) AS other,
       CAST(sum(CASE WHEN label = 'Defaulted' THEN 1 ELSE 0 END) AS DOUBLE) / count(*) AS default_rate
FROM cur GROUP BY 1
