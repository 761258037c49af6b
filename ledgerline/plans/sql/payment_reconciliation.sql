WITH {history_payments}, {fact_payments},
source AS (
    SELECT payment_id, payment_date, payment_amount FROM (
        SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY loaded_at DESC) AS rn FROM payments WHERE payment_id IS NOT NULL
    ) WHERE rn = 1
)
SELECT s.payment_id, s.payment_date AS source_date, s.payment_amount AS source_amount,
       f.payment_date AS fact_date, f.payment_amount AS fact_amount,
       CASE WHEN f.payment_id IS NULL OR f.payment_date IS DISTINCT FROM h.payment_date
                 OR f.payment_amount IS DISTINCT FROM h.payment_amount THEN 'skipped_late' ELSE 'ignored_edit' END AS cause
FROM source s
LEFT JOIN (SELECT * FROM history_payments WHERE valid_to IS NULL) h ON h.payment_id = s.payment_id
LEFT JOIN fact_versions f ON f.payment_id = s.payment_id
WHERE f.payment_id IS NULL OR f.payment_date IS DISTINCT FROM s.payment_date OR f.payment_amount IS DISTINCT FROM s.payment_amount
