-- Loan change history: a row opens a version, at its load time, when a
-- compared column differs (null-safely) from the key's previous row.
history_loans AS (
    SELECT loan_id, application_id, customer_id, loan_amount, interest_rate, start_date, end_date, status, loaded_at,
           loaded_at AS valid_from,
           lead(loaded_at) OVER (PARTITION BY loan_id ORDER BY loaded_at) AS valid_to
    FROM (
        SELECT *,
               row_number() OVER w AS rn,
               lag(customer_id) OVER w AS p_customer_id, lag(loan_amount) OVER w AS p_loan_amount,
               lag(interest_rate) OVER w AS p_interest_rate, lag(start_date) OVER w AS p_start_date,
               lag(end_date) OVER w AS p_end_date, lag(status) OVER w AS p_status
        FROM (SELECT DISTINCT * FROM loans WHERE loan_id IS NOT NULL)
        WINDOW w AS (PARTITION BY loan_id ORDER BY loaded_at)
    )
    WHERE rn = 1
       OR customer_id IS DISTINCT FROM p_customer_id OR loan_amount IS DISTINCT FROM p_loan_amount
       OR interest_rate IS DISTINCT FROM p_interest_rate OR start_date IS DISTINCT FROM p_start_date
       OR end_date IS DISTINCT FROM p_end_date OR status IS DISTINCT FROM p_status
)
