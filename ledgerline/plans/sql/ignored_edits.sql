WITH c AS (
    SELECT *, max(created_at) OVER w AS prev_max FROM (SELECT DISTINCT * FROM customers WHERE customer_id IS NOT NULL)
    WINDOW w AS (PARTITION BY customer_id ORDER BY loaded_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), c2 AS (
    SELECT *, sum(CASE WHEN opens THEN 1 ELSE 0 END) OVER (PARTITION BY customer_id ORDER BY loaded_at ROWS UNBOUNDED PRECEDING) AS grp
    FROM (SELECT *, created_at IS NOT NULL AND (prev_max IS NULL OR created_at > prev_max) AS opens FROM c)
), a AS (
    SELECT *, max(updated_at) OVER w AS prev_max FROM (SELECT DISTINCT * FROM loan_applications WHERE application_id IS NOT NULL)
    WINDOW w AS (PARTITION BY application_id ORDER BY loaded_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), a2 AS (
    SELECT *, sum(CASE WHEN opens THEN 1 ELSE 0 END) OVER (PARTITION BY application_id ORDER BY loaded_at ROWS UNBOUNDED PRECEDING) AS grp
    FROM (SELECT *, updated_at IS NOT NULL AND (prev_max IS NULL OR updated_at > prev_max) AS opens FROM a)
), p AS (
    SELECT *, max(payment_date) OVER w AS prev_max FROM (SELECT DISTINCT * FROM payments WHERE payment_id IS NOT NULL)
    WINDOW w AS (PARTITION BY payment_id ORDER BY loaded_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), p2 AS (
    SELECT *, sum(CASE WHEN opens THEN 1 ELSE 0 END) OVER (PARTITION BY payment_id ORDER BY loaded_at ROWS UNBOUNDED PRECEDING) AS grp
    FROM (SELECT *, payment_date IS NOT NULL AND (prev_max IS NULL OR payment_date > prev_max) AS opens FROM p)
)
SELECT 'customers' AS source, x.loaded_at, count(*) AS ignored_rows
FROM c2 x JOIN c2 o ON o.customer_id = x.customer_id AND o.grp = x.grp AND o.opens
WHERE NOT x.opens AND x.grp > 0
  AND (x.first_name IS DISTINCT FROM o.first_name OR x.last_name IS DISTINCT FROM o.last_name
       OR x.email IS DISTINCT FROM o.email OR x.created_at IS DISTINCT FROM o.created_at)
GROUP BY x.loaded_at
UNION ALL
SELECT 'loan_applications', x.loaded_at, count(*)
FROM a2 x JOIN a2 o ON o.application_id = x.application_id AND o.grp = x.grp AND o.opens
WHERE NOT x.opens AND x.grp > 0
  AND (x.customer_id IS DISTINCT FROM o.customer_id OR x.application_date IS DISTINCT FROM o.application_date
       OR x.loan_amount_requested IS DISTINCT FROM o.loan_amount_requested OR x.status IS DISTINCT FROM o.status
       OR x.updated_at IS DISTINCT FROM o.updated_at)
GROUP BY x.loaded_at
UNION ALL
SELECT 'payments', x.loaded_at, count(*)
FROM p2 x JOIN p2 o ON o.payment_id = x.payment_id AND o.grp = x.grp AND o.opens
WHERE NOT x.opens AND x.grp > 0
  AND (x.loan_id IS DISTINCT FROM o.loan_id OR x.customer_id IS DISTINCT FROM o.customer_id
       OR x.payment_amount IS DISTINCT FROM o.payment_amount OR x.payment_date IS DISTINCT FROM o.payment_date
       OR x.payment_type IS DISTINCT FROM o.payment_type)
GROUP BY x.loaded_at
