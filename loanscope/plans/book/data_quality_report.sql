WITH rules AS (
    SELECT 'not_missing' AS rule, column_name FROM (DESCRIBE loans)
    WHERE column_name NOT IN ('application_id', 'branch_id', 'applied_at')
    UNION ALL
    VALUES ('binary', 'is_default'), ('in_range', 'credit_score'), ('positive', 'loan_term'),
           ('log_not_negative', 'annual_income'), ('log_not_negative', 'loan_amount'),
           ('finite', 'dti_ratio'), ('finite', 'employment_years')
), cells AS (
    SELECT *, CASE WHEN column_name NOT IN ('home_ownership', 'loan_purpose')
                   THEN try_cast(cell AS DOUBLE) END AS x
    FROM (SELECT application_id, COLUMNS(* EXCLUDE (application_id))::VARCHAR FROM loans)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (application_id))))
), violations AS (
    SELECT rule, column_name, application_id
    FROM rules JOIN cells USING (column_name)
    WHERE CASE rule WHEN 'not_missing' THEN cell IS NULL OR isnan(x)
                    WHEN 'binary' THEN x NOT IN (0, 1)
                    WHEN 'in_range' THEN x < 300 OR x > 850
                    WHEN 'positive' THEN x <= 0
                    WHEN 'log_not_negative' THEN x < 0
                    WHEN 'finite' THEN isinf(x) END
)
SELECT rule, column_name, (SELECT count(*) FROM loans) AS rows_checked,
       count(application_id) AS violations, count(application_id) = 0 AS passed,
       min(application_id) AS example_id
FROM rules LEFT JOIN violations USING (rule, column_name)
GROUP BY rule, column_name
