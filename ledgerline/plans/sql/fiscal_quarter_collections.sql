WITH {history_payments},
cur AS (
    SELECT *,
           CASE WHEN month(payment_date) < 2 THEN year(payment_date) ELSE year(payment_date) + 1 END AS fy,
           CASE WHEN month(payment_date) < 2 THEN 4 WHEN month(payment_date) < 5 THEN 1
                WHEN month(payment_date) < 8 THEN 2 WHEN month(payment_date) < 11 THEN 3 ELSE 4 END AS fq,
           CASE WHEN lower(payment_type) LIKE '%scheduled%' THEN 'Scheduled'
                WHEN lower(payment_type) LIKE '%prepayment%' THEN 'Prepayment' ELSE 'Other' END AS label
    FROM history_payments WHERE valid_to IS NULL
)
SELECT CAST(fy AS INTEGER) AS fiscal_year, CAST(fq AS INTEGER) AS fiscal_quarter,
       'FY' || substr(CAST(fy AS VARCHAR), 3, 2) || '-Q' || CAST(fq AS VARCHAR) AS fiscal_quarter_name_fy,
       CAST(coalesce(sum(payment_amount), 0) AS DECIMAL(28,2)) AS total_amount,
       CAST(coalesce(sum(CASE WHEN label = 'Scheduled' THEN payment_amount END), 0) AS DECIMAL(28,2)) AS scheduled_amount,
       CAST(coalesce(sum(CASE WHEN label = 'Prepayment' THEN payment_amount END), 0) AS DECIMAL(28,2)) AS prepayment_amount,
       count(*) AS payments
FROM cur GROUP BY fy, fq
