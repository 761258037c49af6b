-- Per calendar day: the six loan counts (range join of days to loan
-- versions) and the payment amounts of the incremental fact.
measure_versions AS (
    SELECT loan_id, start_date AS disbursement_date, end_date AS maturity_date, valid_from,
           coalesce(valid_to, TIMESTAMP '9999-12-31 00:00:00') AS valid_to,
           CASE WHEN lower(status) LIKE '%active%' THEN 'active' WHEN lower(status) LIKE '%paid%' THEN 'paid'
                WHEN lower(status) LIKE '%defaulted%' THEN 'defaulted' ELSE 'other' END AS s
    FROM history_loans
),
measure_days AS (
    SELECT CAST(d AS DATE) AS date_day
    FROM generate_series(TIMESTAMP '2017-01-01', TIMESTAMP '2024-01-31', INTERVAL 1 DAY) t(d)
),
measure_loans AS (
    SELECT date_day,
           count(DISTINCT loan_id) AS total_loans,
           count(DISTINCT CASE WHEN disbursement_date = date_day THEN loan_id END) AS total_loans_disbursed,
           count(DISTINCT CASE WHEN maturity_date = date_day THEN loan_id END) AS total_loans_matured,
           count(DISTINCT CASE WHEN s = 'active' THEN loan_id END) AS total_loans_active,
           count(DISTINCT CASE WHEN s = 'paid' THEN loan_id END) AS total_loans_paid,
           count(DISTINCT CASE WHEN s = 'defaulted' THEN loan_id END) AS total_loans_defaulted
    FROM measure_days LEFT JOIN measure_versions v
      ON v.valid_from <= CAST(date_day AS TIMESTAMP) AND CAST(date_day AS TIMESTAMP) < v.valid_to
     AND v.disbursement_date <= date_day AND date_day <= v.maturity_date
    GROUP BY date_day
),
measure_payments AS (
    SELECT payment_date AS date_day,
           sum(CASE WHEN payment_type = 'Scheduled' THEN payment_amount ELSE 0 END) AS total_scheduled_payment_amount,
           sum(CASE WHEN payment_type = 'Prepayment' THEN payment_amount ELSE 0 END) AS total_prepayment_payment_amount,
           sum(payment_amount) AS total_payment_amount
    FROM fact GROUP BY payment_date
),
daily_measures AS (
    SELECT l.*, p.total_scheduled_payment_amount, p.total_prepayment_payment_amount, p.total_payment_amount
    FROM measure_loans l LEFT JOIN measure_payments p USING (date_day)
),
grain_rows AS (
    SELECT 'year' AS time_slice, CAST(year(date_day) AS VARCHAR) AS time_value, * FROM daily_measures
    UNION ALL SELECT 'quarter', CAST(year(date_day) AS VARCHAR) || CAST(quarter(date_day) AS VARCHAR), * FROM daily_measures
    UNION ALL SELECT 'month', CAST(year(date_day) AS VARCHAR) || CAST(month(date_day) AS VARCHAR), * FROM daily_measures
    UNION ALL SELECT 'day', strftime(date_day, '%Y-%m-%d'), * FROM daily_measures
),
grains AS (
    SELECT time_slice, time_value, min(date_day) AS period_start,
           CAST(sum(total_loans) AS BIGINT) AS total_loans,
           CAST(sum(total_loans_disbursed) AS BIGINT) AS total_loans_disbursed,
           CAST(sum(total_loans_matured) AS BIGINT) AS total_loans_matured,
           CAST(sum(total_loans_active) AS BIGINT) AS total_loans_active,
           CAST(sum(total_loans_paid) AS BIGINT) AS total_loans_paid,
           CAST(sum(total_loans_defaulted) AS BIGINT) AS total_loans_defaulted,
           CAST(sum(total_scheduled_payment_amount) AS DECIMAL(28,2)) AS total_scheduled_payment_amount,
           CAST(sum(total_prepayment_payment_amount) AS DECIMAL(28,2)) AS total_prepayment_payment_amount,
           CAST(sum(total_payment_amount) AS DECIMAL(28,2)) AS total_payment_amount
    FROM grain_rows GROUP BY time_slice, time_value
)
