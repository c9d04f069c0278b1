WITH learned AS (FROM {category_levels}),
     given AS (
    WITH loans AS (SELECT DISTINCT * REPLACE (submission_id AS application_id) FROM applications)
    SELECT *, list_position(
        ['home_ownership', 'loan_purpose', 'credit_band', 'age_group'], column_name
    ) AS place
    FROM {loan_levels}
)
SELECT application_id AS submission_id,
       coalesce(list(indicator ORDER BY place) FILTER (indicator IS NOT NULL), []) AS indicators,
       (count(*) - count(level_no))::INT AS unseen_values,
       (SELECT count(indicator) FROM learned)::INT AS width
FROM given LEFT JOIN learned USING (column_name, level)
WHERE place > 0
GROUP BY application_id
