WITH RECURSIVE {history_loans}, {history_payments},
terms AS (SELECT loan_id, loan_amount, start_date FROM history_loans WHERE valid_to IS NULL),
paid AS (
    SELECT loan_id, payment_date, sum(payment_amount) AS paid, row_number() OVER (PARTITION BY loan_id ORDER BY payment_date) AS n,
           lag(payment_date) OVER (PARTITION BY loan_id ORDER BY payment_date) AS previous
    FROM history_payments WHERE valid_to IS NULL AND payment_amount IS NOT NULL GROUP BY loan_id, payment_date
),
-- every day of each period, with the rate of the version valid at its start
days AS (
    SELECT p.loan_id, p.n, unnest(range(CAST(greatest(coalesce(p.previous, t.start_date), t.start_date) AS TIMESTAMP), CAST(p.payment_date AS TIMESTAMP), INTERVAL 1 DAY)) AS day
    FROM paid p JOIN terms t USING (loan_id)
),
first_rates AS (SELECT loan_id, arg_min(coalesce(interest_rate, 0), valid_from) AS first_rate FROM history_loans GROUP BY loan_id),
rates AS (
    SELECT d.loan_id, d.n, sum(CASE WHEN h.loan_id IS NULL THEN f.first_rate ELSE coalesce(h.interest_rate, 0) END) AS rate_days
    FROM days d JOIN first_rates f USING (loan_id)
    LEFT JOIN history_loans h ON h.loan_id = d.loan_id AND h.valid_from <= d.day AND (h.valid_to IS NULL OR d.day < h.valid_to)
    GROUP BY d.loan_id, d.n
),
periods AS (
    SELECT p.loan_id, p.n, p.payment_date, CAST(p.paid AS DECIMAL(28,2)) AS paid, t.loan_amount, CAST(coalesce(r.rate_days, 0) AS DECIMAL(14,4)) AS rate_days
    FROM paid p JOIN terms t USING (loan_id) LEFT JOIN rates r USING (loan_id, n)
),
grown AS (
    SELECT *, CAST(0 AS DECIMAL(28,2)) AS due_before, CAST(loan_amount AS DECIMAL(28,2)) AS principal_before FROM periods WHERE n = 1
),
statement AS (
    SELECT loan_id, n, payment_date, paid, due, greatest(least(paid, due), 0) AS interest_paid, principal_before
    FROM (SELECT *, CAST(due_before + (CAST(greatest(principal_before, 0) * 100 AS HUGEINT) * CAST(rate_days * 10000 AS HUGEINT) * 2 + 365000000) // 730000000 / 100::DECIMAL(5,2) AS DECIMAL(28,2)) AS due FROM grown)
    UNION ALL
    SELECT loan_id, n, payment_date, paid, due, greatest(least(paid, due), 0), principal_before
    FROM (
        SELECT *, CAST(due_before + (CAST(greatest(principal_before, 0) * 100 AS HUGEINT) * CAST(rate_days * 10000 AS HUGEINT) * 2 + 365000000) // 730000000 / 100::DECIMAL(5,2) AS DECIMAL(28,2)) AS due
        FROM (
            SELECT p.*, CAST(s.due - s.interest_paid AS DECIMAL(28,2)) AS due_before,
                   CAST(s.principal_before - (s.paid - s.interest_paid) AS DECIMAL(28,2)) AS principal_before
            FROM statement s JOIN periods p ON p.loan_id = s.loan_id AND p.n = s.n + 1
        )
    )
)
SELECT loan_id, payment_date, paid, CAST(interest_paid AS DECIMAL(28,2)) AS interest_paid, CAST(paid - interest_paid AS DECIMAL(28,2)) AS principal_paid,
       CAST(due - interest_paid AS DECIMAL(28,2)) AS interest_due, CAST(principal_before - (paid - interest_paid) AS DECIMAL(28,2)) AS principal
FROM statement
