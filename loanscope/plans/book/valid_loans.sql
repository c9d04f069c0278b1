SELECT * FROM loans
WHERE application_id IN (SELECT application_id FROM {loan_validation} WHERE is_valid)
