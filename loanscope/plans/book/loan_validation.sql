SELECT application_id, reasons = '' AS is_valid, reasons
FROM (
    SELECT application_id, concat_ws(',',
        CASE WHEN list_contains([
                age IS NULL, annual_income IS NULL, loan_amount IS NULL, loan_term IS NULL,
                credit_score IS NULL, num_credit_lines IS NULL, delinq_2yrs IS NULL,
                home_ownership IS NULL, loan_purpose IS NULL, num_inquiries IS NULL,
                isfinite(dti_ratio) IS NOT TRUE, isfinite(employment_years) IS NOT TRUE
            ], true) THEN 'missing' END,
        CASE WHEN credit_score < 300 OR credit_score > 850 THEN 'credit_score' END,
        CASE WHEN annual_income < 0 OR loan_amount < 0 THEN 'negative_amount' END,
        CASE WHEN loan_term <= 0 THEN 'loan_term' END,
        CASE WHEN is_default IS NULL OR is_default NOT IN (0, 1) THEN 'label' END
    ) AS reasons
    FROM loans
)
