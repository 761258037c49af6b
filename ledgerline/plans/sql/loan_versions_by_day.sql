WITH {history_loans},
versions AS (
    SELECT md5(coalesce(CAST(loan_id AS VARCHAR), '_null_key_part_') || '-' ||
               coalesce(strftime(valid_from, '%Y-%m-%d %H:%M:%S.%f'), '_null_key_part_')) AS loan_scd2_id,
           CAST(loan_id AS VARCHAR) AS source_approved_loan_number,
           CASE WHEN lower(status) LIKE '%active%' THEN 'Active' WHEN lower(status) LIKE '%paid%' THEN 'Paid'
                WHEN lower(status) LIKE '%defaulted%' THEN 'Defaulted' ELSE 'Other Loan Status' END AS loan_status,
           start_date, end_date, valid_from, coalesce(valid_to, TIMESTAMP '9999-12-31 00:00:00') AS valid_to
    FROM history_loans
),
days AS (
    SELECT CAST(d AS DATE) AS date_day
    FROM generate_series(TIMESTAMP '2017-01-01', TIMESTAMP '2024-01-31', INTERVAL 1 DAY) t(d)
)
SELECT days.date_day, v.loan_scd2_id, v.source_approved_loan_number, v.loan_status
FROM days LEFT JOIN versions v
  ON v.valid_from <= CAST(days.date_day AS TIMESTAMP) AND CAST(days.date_day AS TIMESTAMP) < v.valid_to
 AND v.start_date <= days.date_day AND days.date_day <= v.end_date
