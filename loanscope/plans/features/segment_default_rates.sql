WITH valid AS (FROM {valid_loans})
SELECT column_name AS dimension, level, count(*) AS loans, sum(is_default)::BIGINT AS defaults,
       avg(is_default) AS default_rate,
       avg(is_default) / (SELECT nullif(avg(is_default), 0) FROM valid) AS lift,
       avg(loan_amount) AS mean_amount
FROM valid JOIN {loan_levels} USING (application_id)
GROUP BY column_name, level
