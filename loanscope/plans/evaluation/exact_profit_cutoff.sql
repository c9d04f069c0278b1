WITH candidates AS (
    SELECT model_name, coalesce(score, 2) AS cutoff,
           max(tp + fp) OVER model - tp - fp AS approved,
           max(tp) OVER model - tp AS approved_defaults,
           500 * (approved - approved_defaults) - 2000 * approved_defaults AS profit
    FROM {roc_points}
    WINDOW model AS (PARTITION BY model_name)
)
SELECT candidates.*, best_intended_profit AS grid_profit
FROM candidates JOIN {optimal_thresholds} USING (model_name)
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY profit DESC, cutoff) = 1
