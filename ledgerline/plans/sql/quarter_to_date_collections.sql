WITH {history_payments},
cur AS (
    SELECT payment_amount, payment_date,
           CAST(date_trunc('month', payment_date) - to_months(CAST((month(payment_date) + 1) % 3 AS INTEGER)) AS DATE) AS q
    FROM history_payments WHERE valid_to IS NULL
),
today AS (
    SELECT DATE '2024-01-31' AS d,
           CAST(date_trunc('month', DATE '2024-01-31') - to_months(CAST((month(DATE '2024-01-31') + 1) % 3 AS INTEGER)) AS DATE) AS q
),
n AS (SELECT date_diff('day', q, d) + 1 AS n, q AS last_q FROM today),
quarters AS (
    SELECT CAST(g AS DATE) AS q
    FROM generate_series((SELECT CAST(min(q) AS TIMESTAMP) FROM cur), (SELECT CAST(last_q AS TIMESTAMP) FROM n),
                         INTERVAL 3 MONTH) t(g)
),
sums AS (
    SELECT q, sum(payment_amount) AS amount, count(*) AS payments
    FROM cur, n WHERE date_diff('day', q, payment_date) + 1 <= n.n GROUP BY q
)
SELECT CAST(CASE WHEN month(quarters.q) < 2 THEN year(quarters.q) ELSE year(quarters.q) + 1 END AS INTEGER) AS fiscal_year,
       CAST(CASE WHEN month(quarters.q) < 2 THEN 4 WHEN month(quarters.q) < 5 THEN 1
                 WHEN month(quarters.q) < 8 THEN 2 WHEN month(quarters.q) < 11 THEN 3 ELSE 4 END AS INTEGER) AS fiscal_quarter,
       CAST(least(n.n, date_diff('day', quarters.q, CAST(quarters.q + INTERVAL 3 MONTH AS DATE))) AS INTEGER) AS days_counted,
       CAST(coalesce(sums.amount, 0) AS DECIMAL(28,2)) AS amount,
       CAST(coalesce(sums.payments, 0) AS BIGINT) AS payments
FROM quarters CROSS JOIN n LEFT JOIN sums ON sums.q = quarters.q
