-- Daily loan counts written as the plain range join of days to loan versions.
WITH {history_loans},
versions AS (
    SELECT loan_id, start_date AS disbursement_date, end_date AS maturity_date, valid_from,
           coalesce(valid_to, TIMESTAMP '9999-12-31 00:00:00') AS valid_to,
           CASE WHEN lower(status) LIKE '%active%' THEN 'Active' WHEN lower(status) LIKE '%paid%' THEN 'Paid'
                WHEN lower(status) LIKE '%defaulted%' THEN 'Defaulted' ELSE 'Other Loan Status' END AS loan_status
    FROM history_loans
),
days AS (
    SELECT CAST(d AS DATE) AS date_day
    FROM generate_series(TIMESTAMP '2017-01-01', TIMESTAMP '2024-01-31', INTERVAL 1 DAY) t(d)
),
joined AS (
    SELECT days.date_day, v.*
    FROM days LEFT JOIN versions v
      ON v.valid_from <= CAST(days.date_day AS TIMESTAMP) AND CAST(days.date_day AS TIMESTAMP) < v.valid_to
     AND v.disbursement_date <= days.date_day AND days.date_day <= v.maturity_date
)
SELECT date_day, date_day AS date_actual, strftime(date_day, '%a') AS day_name,
       CAST(month(date_day) AS INTEGER) AS month_actual, CAST(year(date_day) AS INTEGER) AS year_actual,
       CAST(quarter(date_day) AS INTEGER) AS quarter_actual,
       CAST(count(DISTINCT loan_id) AS BIGINT) AS total_loans,
       CAST(count(DISTINCT CASE WHEN disbursement_date = date_day THEN loan_id END) AS BIGINT) AS total_loans_disbursed,
       CAST(count(DISTINCT CASE WHEN lower(loan_status) = 'active' THEN loan_id END) AS BIGINT) AS total_loans_active,
       CAST(count(DISTINCT CASE WHEN lower(loan_status) = 'paid' THEN loan_id END) AS BIGINT) AS total_loans_paid,
       CAST(count(DISTINCT CASE WHEN lower(loan_status) = 'defaulted' THEN loan_id END) AS BIGINT) AS total_loans_defaulted,
       CAST(count(DISTINCT CASE WHEN maturity_date = date_day THEN loan_id END) AS BIGINT) AS total_loans_matured,
       {{'created_by': 'ledgerline', 'updated_by': 'ledgerline', 'model_created_date': DATE '2024-01-01',
         'model_updated_date': DATE '2024-01-01'}} AS model_metadata,
       TIMESTAMP '2024-01-31 12:00:00' AS audit_updated_at, TIMESTAMP '2024-01-31 12:00:00' AS audit_created_at
FROM joined
GROUP BY date_day
