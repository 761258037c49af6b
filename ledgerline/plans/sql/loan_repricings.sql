WITH {history_loans}
SELECT loan_id, valid_from AS changed_at, prev_rate AS old_rate, interest_rate AS new_rate
FROM (
    SELECT *, lag(interest_rate) OVER w AS prev_rate, row_number() OVER w AS rn
    FROM history_loans WINDOW w AS (PARTITION BY loan_id ORDER BY valid_from)
)
WHERE rn > 1 AND interest_rate IS DISTINCT FROM prev_rate
