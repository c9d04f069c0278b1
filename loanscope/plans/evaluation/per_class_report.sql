WITH predictions AS (
    SELECT model_name, t_profit AS threshold, is_default, (y_prob >= t_profit)::INT AS predicted,
           unnest([0, 1]) AS class
    FROM {usable_scores} JOIN {optimal_thresholds} USING (model_name)
), classes AS (
    SELECT model_name, ['No Default', 'Default'][class + 1] AS row_name, threshold,
           coalesce(avg((is_default = class)::INT) FILTER (predicted = class), 0) AS "precision",
           coalesce(avg((predicted = class)::INT) FILTER (is_default = class), 0) AS recall,
           coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1,
           count(*) FILTER (is_default = class) AS support
    FROM predictions GROUP BY model_name, class, threshold
)
FROM classes
UNION ALL
SELECT model_name, unnest(['accuracy', 'macro avg', 'weighted avg']), threshold,
       unnest([NULL, avg("precision"), weighted_avg("precision", support)]),
       unnest([NULL, avg(recall), weighted_avg(recall, support)]),
       unnest([weighted_avg(recall, support), avg(f1), weighted_avg(f1, support)]),
       sum(support)::BIGINT
FROM classes GROUP BY model_name, threshold
