WITH {history_loan_applications},
apps AS (
    SELECT application_id, CAST(date_trunc('month', application_date) AS DATE) AS month,
           CASE WHEN lower(status) LIKE '%pending%' THEN 'Pending' WHEN lower(status) LIKE '%approved%' THEN 'Approved'
                WHEN lower(status) LIKE '%rejected%' THEN 'Rejected' ELSE 'Other' END AS label
    FROM history_loan_applications WHERE valid_to IS NULL
),
funded AS (SELECT DISTINCT application_id FROM loans WHERE application_id IS NOT NULL),
agg AS (
    SELECT month, count(*) AS applications,
           CAST(sum(CASE WHEN label = 'Pending' THEN 1 ELSE 0 END) AS BIGINT) AS pending,
           CAST(sum(CASE WHEN label = 'Approved' THEN 1 ELSE 0 END) AS BIGINT) AS approved,
           CAST(sum(CASE WHEN label = 'Rejected' THEN 1 ELSE 0 END) AS BIGINT) AS rejected,
           CAST(sum(CASE WHEN label = 'Other' THEN 1 ELSE 0 END) AS BIGINT) AS other,
           CAST(count(f.application_id) AS BIGINT) AS funded
    FROM apps LEFT JOIN funded f USING (application_id)
    GROUP BY month
)
SELECT *, CASE WHEN approved + rejected > 0 THEN CAST(approved AS DOUBLE) / (approved + rejected) END AS approval_rate
FROM agg
