WITH {history_loan_applications}
SELECT * FROM history_loan_applications
