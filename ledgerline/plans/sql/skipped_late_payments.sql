WITH {history_payments},
marks AS (
    SELECT loaded_at,
           max(load_max) OVER (ORDER BY loaded_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
    FROM (SELECT loaded_at, max(payment_date) AS load_max FROM payments GROUP BY loaded_at)
)
SELECT h.loaded_at, count(*) AS skipped_rows,
       CAST(coalesce(sum(h.payment_amount), 0) AS DECIMAL(28,2)) AS skipped_amount
FROM history_payments h JOIN marks m ON h.loaded_at = m.loaded_at
WHERE m.mark IS NOT NULL AND h.payment_date < m.mark
GROUP BY h.loaded_at
