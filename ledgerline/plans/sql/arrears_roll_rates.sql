WITH {history_loans}, {history_payments},
ends AS (
    SELECT CAST(f AS DATE) - 1 AS month_end, f AS next_day
    FROM generate_series(date_trunc('month', CAST((SELECT min(loaded_at) FROM loans) AS TIMESTAMP)) + INTERVAL 1 MONTH,
                         TIMESTAMP '2024-02-01', INTERVAL 1 MONTH) t(f)
),
held AS (
    SELECT e.month_end, l.loan_id, l.loan_amount, lower(l.status) AS status,
           e.month_end - coalesce((SELECT max(p.payment_date) FROM history_payments p
                                   WHERE p.valid_to IS NULL AND p.payment_amount > 0
                                     AND p.loan_id = l.loan_id AND p.payment_date <= e.month_end), l.start_date) AS days
    FROM ends e JOIN history_loans l
      ON l.valid_from < e.next_day AND (l.valid_to IS NULL OR l.valid_to >= e.next_day)
),
states AS (
    SELECT month_end, loan_id, loan_amount,
           CASE WHEN status LIKE '%active%' THEN
                     CASE WHEN days <= 30 THEN '0-30' WHEN days <= 60 THEN '31-60' WHEN days <= 90 THEN '61-90' ELSE 'over 90' END
                WHEN status LIKE '%paid%' THEN 'Paid' WHEN status LIKE '%defaulted%' THEN 'Defaulted'
                ELSE 'Other Loan Status' END AS state
    FROM held
)
SELECT now.month_end, coalesce(earlier.state, 'New') AS from_state, now.state AS to_state,
       count(*) AS loans, CAST(sum(now.loan_amount) AS DECIMAL(28,2)) AS amount
FROM states now LEFT JOIN states earlier
  ON earlier.loan_id = now.loan_id AND earlier.month_end = CAST(date_trunc('month', now.month_end) AS DATE) - 1
WHERE now.month_end > (SELECT min(month_end) FROM ends)
GROUP BY ALL
