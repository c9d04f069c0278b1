SELECT ['No Default', 'Default'][is_default + 1] AS actual, model_name, t_profit AS threshold,
       count(*) FILTER (y_prob < t_profit) AS predicted_no_default,
       count(*) FILTER (y_prob >= t_profit) AS predicted_default
FROM {usable_scores} JOIN {optimal_thresholds} USING (model_name)
WHERE model_name IN (SELECT model_name FROM {model_ranking} WHERE is_best)
GROUP BY is_default, model_name, t_profit
