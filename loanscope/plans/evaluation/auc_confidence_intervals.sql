WITH placed AS (
    SELECT *,
           (sum(1 - is_default) OVER upward - sum(1 - is_default) OVER tied / 2)
               / nullif(sum(1 - is_default) OVER model, 0) AS non_defaults_below,
           (sum(is_default) OVER downward - sum(is_default) OVER tied / 2)
               / nullif(sum(is_default) OVER model, 0) AS defaults_above
    FROM {usable_scores}
    WINDOW model AS (PARTITION BY model_name), tied AS (PARTITION BY model_name, y_prob),
           upward AS (PARTITION BY model_name ORDER BY y_prob),
           downward AS (PARTITION BY model_name ORDER BY y_prob DESC)
)
SELECT model_name, sum(is_default)::BIGINT AS defaults, sum(1 - is_default)::BIGINT AS non_defaults,
       avg(non_defaults_below) FILTER (is_default = 1) AS auc,
       sqrt(var_samp(non_defaults_below) FILTER (is_default = 1) / defaults
            + var_samp(defaults_above) FILTER (is_default = 0) / non_defaults) AS std_error,
       greatest(auc - 1.96 * std_error, 0) AS auc_low, least(auc + 1.96 * std_error, 1) AS auc_high
FROM placed
GROUP BY model_name
HAVING defaults >= 2 AND non_defaults >= 2
