WITH {history_loans}, {history_payments},
recent AS (
    SELECT coalesce(sum(CASE WHEN lower(payment_type) LIKE '%scheduled%' THEN payment_amount END), 0) AS sched,
           coalesce(sum(CASE WHEN lower(payment_type) NOT LIKE '%scheduled%' AND lower(payment_type) LIKE '%prepayment%'
                             THEN payment_amount END), 0) AS prepay
    FROM history_payments
    WHERE valid_to IS NULL AND payment_date >= DATE '2023-10-01' AND payment_date < DATE '2024-01-01'
),
active AS (SELECT end_date FROM history_loans WHERE valid_to IS NULL AND lower(status) LIKE '%active%'),
months AS (SELECT CAST(DATE '2024-01-01' + to_months(i) AS DATE) AS month FROM range(1, 7) t(i)),
per_month AS (
    SELECT month, (SELECT count(*) FROM active WHERE end_date >= month) AS active_loans FROM months
)
SELECT month, CAST(active_loans AS BIGINT) AS active_loans,
       CAST(round(CAST(sched AS DOUBLE) / 3 / greatest((SELECT count(*) FROM active WHERE end_date >= DATE '2023-10-01'), 1)
                  * active_loans, 2) AS DECIMAL(28,2)) AS scheduled_forecast,
       CAST(round(CAST(prepay AS DOUBLE) / 3, 2) AS DECIMAL(28,2)) AS prepayment_forecast
FROM per_month, recent
