WITH {history_loan_applications}
SELECT md5(coalesce(CAST(application_id AS VARCHAR), '_null_key_part_') || '-' ||
           coalesce(strftime(valid_from, '%Y-%m-%d %H:%M:%S.%f'), '_null_key_part_')) AS loan_application_scd2_id,
       md5(coalesce(CAST(application_id AS VARCHAR), '_null_key_part_')) AS application_id,
       md5(coalesce(CAST(customer_id AS VARCHAR), '_null_key_part_')) AS customer_id,
       CAST(application_id AS VARCHAR) AS source_application_number,
       application_date AS application_submit_date, loan_amount_requested AS requested_loan_amount,
       CASE WHEN lower(status) LIKE '%pending%' THEN 'Pending' WHEN lower(status) LIKE '%approved%' THEN 'Approved'
            WHEN lower(status) LIKE '%rejected%' THEN 'Rejected' ELSE 'Other Loan Application Status' END AS application_status,
       updated_at AS updated_at_gmt, updated_at AS updated_at_local,
       CAST(row_number() OVER (PARTITION BY customer_id ORDER BY valid_from, CAST(application_id AS VARCHAR)) AS INTEGER) AS version,
       valid_to IS NULL AS is_current, valid_from,
       coalesce(valid_to, TIMESTAMP '9999-12-31 00:00:00') AS valid_to,
       {{'created_by': 'ledgerline', 'updated_by': 'ledgerline', 'model_created_date': DATE '2024-01-01',
         'model_updated_date': DATE '2024-01-01'}} AS model_metadata,
       TIMESTAMP '2024-01-31 12:00:00' AS audit_updated_at, TIMESTAMP '2024-01-31 12:00:00' AS audit_created_at
FROM history_loan_applications
