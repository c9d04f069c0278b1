WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY feature ORDER BY x)
              + (count(*) OVER (PARTITION BY feature, x) - 1) / 2 AS midrank
    FROM {loan_feature_values}
), features AS (
    SELECT column_name AS feature FROM (DESCRIBE FROM {feature_table_build})
    WHERE column_name NOT IN ('application_id', 'is_default')
)
SELECT feature,
       (avg(midrank) FILTER (is_default = 1) - (sum(is_default) + 1) / 2)
           / nullif(sum(1 - is_default), 0) AS auc,
       greatest(auc, 1 - auc) AS strength,
       avg(x) FILTER (is_default = 1) AS mean_default,
       avg(x) FILTER (is_default = 0) AS mean_no_default
FROM features LEFT JOIN ranked USING (feature)
GROUP BY feature
