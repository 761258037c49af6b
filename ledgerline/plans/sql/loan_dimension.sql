WITH {history_loans}
SELECT md5(coalesce(CAST(loan_id AS VARCHAR), '_null_key_part_') || '-' ||
           coalesce(strftime(valid_from, '%Y-%m-%d %H:%M:%S.%f'), '_null_key_part_')) AS loan_scd2_id,
       md5(coalesce(CAST(loan_id AS VARCHAR), '_null_key_part_')) AS loan_id,
       md5(coalesce(CAST(application_id AS VARCHAR), '_null_key_part_')) AS application_id,
       md5(coalesce(CAST(customer_id AS VARCHAR), '_null_key_part_')) AS customer_id,
       CAST(loan_id AS VARCHAR) AS source_approved_loan_number,
       loan_amount AS approved_loan_amount, interest_rate AS annual_interest_rate,
       start_date AS disbursement_date, end_date AS maturity_date,
       CASE WHEN lower(status) LIKE '%active%' THEN 'Active' WHEN lower(status) LIKE '%paid%' THEN 'Paid'
            WHEN lower(status) LIKE '%defaulted%' THEN 'Defaulted' ELSE 'Other Loan Status' END AS loan_status,
       CAST(row_number() OVER (PARTITION BY customer_id ORDER BY valid_from, CAST(loan_id AS VARCHAR)) AS INTEGER) AS version,
       valid_to IS NULL AS is_current, valid_from,
       coalesce(valid_to, TIMESTAMP '9999-12-31 00:00:00') AS valid_to,
       {{'created_by': 'ledgerline', 'updated_by': 'ledgerline', 'model_created_date': DATE '2024-01-01',
         'model_updated_date': DATE '2024-01-01'}} AS model_metadata,
       TIMESTAMP '2024-01-31 12:00:00' AS audit_updated_at, TIMESTAMP '2024-01-31 12:00:00' AS audit_created_at
FROM history_loans
