WITH columns AS (
    SELECT unnest([
        'age', 'annual_income', 'loan_amount', 'loan_term', 'credit_score', 'num_credit_lines',
        'delinq_2yrs', 'dti_ratio', 'employment_years', 'num_inquiries', 'is_default'
    ]) AS column_name
), cells AS (
    UNPIVOT (
        SELECT COLUMNS(* EXCLUDE (
            application_id, branch_id, applied_at, home_ownership, loan_purpose
        ))::DOUBLE
        FROM loans
    ) ON COLUMNS(*) INTO NAME column_name VALUE x
)
SELECT column_name, (SELECT count(*) FROM loans) AS table_rows, count(x) AS value_count,
       avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_value,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75,
       max(x) AS max_value
FROM columns LEFT JOIN (FROM cells WHERE isfinite(x)) USING (column_name)
GROUP BY column_name
