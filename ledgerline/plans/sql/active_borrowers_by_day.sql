WITH {history_loans},
versions AS (
    SELECT customer_id, start_date, end_date, valid_from, coalesce(valid_to, TIMESTAMP '9999-12-31 00:00:00') AS valid_to
    FROM history_loans WHERE lower(status) LIKE '%active%'
),
days AS (
    SELECT CAST(d AS DATE) AS date_day
    FROM generate_series(TIMESTAMP '2022-01-03', TIMESTAMP '2024-01-31', INTERVAL 1 DAY) t(d)
)
SELECT days.date_day, count(DISTINCT v.customer_id) AS borrowers
FROM days LEFT JOIN versions v
  ON v.valid_from <= CAST(days.date_day AS TIMESTAMP) AND CAST(days.date_day AS TIMESTAMP) < v.valid_to
 AND v.start_date <= days.date_day AND days.date_day <= v.end_date
GROUP BY days.date_day
