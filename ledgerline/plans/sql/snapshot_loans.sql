WITH {history_loans}
SELECT * FROM history_loans
