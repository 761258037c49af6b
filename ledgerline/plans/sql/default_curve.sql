WITH {history_loans},
labelled AS (
    SELECT loan_id, valid_from, start_date, row_number() OVER (PARTITION BY loan_id ORDER BY valid_from) AS version,
           CASE WHEN lower(status) LIKE '%active%' THEN 'Active' WHEN lower(status) LIKE '%paid%' THEN 'Paid'
                WHEN lower(status) LIKE '%defaulted%' THEN 'Defaulted' ELSE 'Other Loan Status' END AS label
    FROM history_loans WHERE valid_from < DATE '2024-02-01'
),
ends AS (
    SELECT loan_id, min(valid_from) AS left_at, arg_min(label, valid_from) AS left_as FROM labelled WHERE label <> 'Active' GROUP BY loan_id
),
observed AS (
    SELECT greatest(floor(date_diff('day', f.start_date, CAST(f.valid_from AS DATE)) / 30), 0) AS entry,
           greatest(floor(date_diff('day', f.start_date, coalesce(CAST(e.left_at AS DATE), DATE '2024-01-31')) / 30), 0) AS leave,
           coalesce(e.left_as = 'Defaulted', false) AS defaulted
    FROM labelled f LEFT JOIN ends e USING (loan_id) WHERE f.version = 1 AND f.label = 'Active'
),
counts AS (
    SELECT a.age, count(*) AS at_risk, count(*) FILTER (WHERE o.defaulted AND o.leave = a.age) AS defaults
    FROM (SELECT unnest(range(0, (SELECT CAST(max(leave) AS BIGINT) + 1 FROM observed))) AS age) a
    JOIN observed o ON a.age BETWEEN o.entry AND o.leave GROUP BY a.age
)
SELECT CAST(c.age AS INTEGER) AS age, c.at_risk, c.defaults, 1 - product(1 - p.defaults / p.at_risk) AS default_chance
FROM counts c JOIN counts p ON p.age <= c.age GROUP BY c.age, c.at_risk, c.defaults
