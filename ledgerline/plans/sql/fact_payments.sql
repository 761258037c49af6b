-- The incrementally loaded payment fact after the last load: a version is
-- admitted when dated on or after the greatest payment date of all loads
-- before the one that opened it; each payment keeps its newest admitted one.
fact_marks AS (
    SELECT loaded_at,
           max(load_max) OVER (ORDER BY loaded_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
    FROM (SELECT loaded_at, max(payment_date) AS load_max FROM payments GROUP BY loaded_at)
),
fact_versions AS (
    SELECT v.* FROM (
        SELECT h.*, row_number() OVER (PARTITION BY h.payment_id ORDER BY h.valid_from DESC) AS rn
        FROM history_payments h JOIN fact_marks m ON h.loaded_at = m.loaded_at
        WHERE m.mark IS NULL OR h.payment_date >= m.mark - INTERVAL ({lookback_days}) DAY
    ) v WHERE rn = 1
),
fact AS (
    SELECT md5(coalesce(CAST(payment_id AS VARCHAR), '_null_key_part_')) AS payment_id,
           payment_id AS source_payment_number,
           md5(coalesce(CAST(loan_id AS VARCHAR), '_null_key_part_')) AS loan_id,
           md5(coalesce(CAST(customer_id AS VARCHAR), '_null_key_part_')) AS customer_id,
           payment_amount, payment_date,
           CASE WHEN lower(payment_type) LIKE '%scheduled%' THEN 'Scheduled'
                WHEN lower(payment_type) LIKE '%prepayment%' THEN 'Prepayment' ELSE 'Other Loan Status' END AS payment_type
    FROM fact_versions
)
