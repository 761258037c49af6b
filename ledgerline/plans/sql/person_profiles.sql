WITH RECURSIVE {history_customers}, {history_loans}, {history_payments},
emails AS (
    SELECT DISTINCT customer_id, lower(trim(email)) AS email FROM customers WHERE customer_id IS NOT NULL AND trim(email) <> ''
),
reach(a, b) AS (
    SELECT customer_id, customer_id FROM customers WHERE customer_id IS NOT NULL
    UNION
    SELECT r.a, y.customer_id FROM reach r JOIN emails x ON x.customer_id = r.b JOIN emails y ON y.email = x.email
),
people AS (SELECT a AS customer_id, min(b) AS person_id FROM reach GROUP BY a),
names AS (
    SELECT p.person_id, h.first_name, h.last_name, h.email,
           row_number() OVER (PARTITION BY p.person_id ORDER BY h.valid_from DESC, h.customer_id) AS rn
    FROM people p JOIN history_customers h USING (customer_id) WHERE h.valid_to IS NULL
),
lent AS (
    SELECT person_id, count(*) AS loans, sum(CASE WHEN lower(status) LIKE '%active%' THEN loan_amount END) AS active_amount
    FROM people JOIN history_loans USING (customer_id) WHERE valid_to IS NULL GROUP BY person_id
),
paid AS (
    SELECT person_id, sum(payment_amount) AS paid_amount
    FROM people JOIN history_payments USING (customer_id) WHERE valid_to IS NULL GROUP BY person_id
)
SELECT p.person_id, p.registrations, n.first_name, n.last_name, n.email, coalesce(l.loans, 0) AS loans,
       CAST(coalesce(l.active_amount, 0) AS DECIMAL(28,2)) AS active_amount,
       CAST(coalesce(d.paid_amount, 0) AS DECIMAL(28,2)) AS paid_amount
FROM (SELECT person_id, count(*) AS registrations FROM people GROUP BY person_id) p
LEFT JOIN names n ON n.person_id = p.person_id AND n.rn = 1
LEFT JOIN lent l ON l.person_id = p.person_id
LEFT JOIN paid d ON d.person_id = p.person_id
