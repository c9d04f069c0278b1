SELECT column_name, level,
       (row_number() OVER (PARTITION BY column_name ORDER BY level) - 1)::INT AS level_no,
       count(*) AS loans,
       CASE WHEN level_no > 0 THEN column_name || '_' || level END AS indicator
FROM {loan_levels} SEMI JOIN {valid_loans} USING (application_id)
WHERE column_name IN ('home_ownership', 'loan_purpose', 'credit_band', 'age_group')
GROUP BY column_name, level
