SELECT DISTINCT * FROM applications
WHERE COLUMNS(* EXCLUDE (branch_id)) IS NOT NULL
  AND isfinite(dti_ratio) AND isfinite(employment_years) AND credit_score BETWEEN 300 AND 850
  AND annual_income >= 0 AND loan_amount >= 0 AND loan_term > 0
