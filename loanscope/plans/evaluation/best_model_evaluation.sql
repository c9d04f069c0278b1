SELECT model_name, threshold, "precision", recall, f1, approval_rate, simulated_profit,
       threshold = t_f1 AS is_best_f1, threshold = t_profit AS is_best_profit
FROM {threshold_sweep} JOIN {optimal_thresholds} USING (model_name)
WHERE model_name IN (SELECT model_name FROM {model_ranking} WHERE is_best)
