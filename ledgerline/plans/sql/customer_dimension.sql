WITH {history_customers}
SELECT md5(coalesce(CAST(customer_id AS VARCHAR), '_null_key_part_') || '-' ||
           coalesce(strftime(valid_from, '%Y-%m-%d %H:%M:%S.%f'), '_null_key_part_')) AS customer_scd2_id,
       md5(coalesce(CAST(customer_id AS VARCHAR), '_null_key_part_')) AS customer_id,
       CAST(customer_id AS VARCHAR) AS source_customer_number,
       created_at AS created_at_gmt, created_at AS created_at_local,
       first_name, last_name, email,
       CAST(row_number() OVER (PARTITION BY customer_id ORDER BY valid_from, CAST(customer_id AS VARCHAR)) AS INTEGER) AS version,
       valid_to IS NULL AS is_current, valid_from,
       coalesce(valid_to, TIMESTAMP '9999-12-31 00:00:00') AS valid_to,
       {{'created_by': 'ledgerline', 'updated_by': 'ledgerline', 'model_created_date': DATE '2024-01-01',
         'model_updated_date': DATE '2024-01-01'}} AS model_metadata,
       TIMESTAMP '2024-01-31 12:00:00' AS audit_updated_at, TIMESTAMP '2024-01-31 12:00:00' AS audit_created_at
FROM history_customers
