WITH {history_loan_applications},
lab AS (
    SELECT application_id, application_date, updated_at,
           CASE WHEN lower(status) LIKE '%pending%' THEN 'Pending' WHEN lower(status) LIKE '%approved%' THEN 'Approved'
                WHEN lower(status) LIKE '%rejected%' THEN 'Rejected' ELSE 'Other' END AS label
    FROM history_loan_applications
),
submitted AS (
    SELECT application_id, min(updated_at) AS submitted_at, arg_min(application_date, updated_at) AS application_date
    FROM lab WHERE label = 'Pending' GROUP BY application_id
),
decided AS (
    SELECT s.application_id, s.application_date, s.submitted_at, min(l.updated_at) AS decided_at
    FROM submitted s JOIN lab l ON l.application_id = s.application_id
    WHERE l.label IN ('Approved', 'Rejected') AND l.updated_at > s.submitted_at
    GROUP BY ALL
)
SELECT CAST(date_trunc('month', application_date) AS DATE) AS month, count(*) AS decided,
       CAST(quantile_cont((epoch_us(decided_at) - epoch_us(submitted_at)) / 3600000000.0, 0.5) AS DOUBLE) AS median_hours
FROM decided GROUP BY 1
