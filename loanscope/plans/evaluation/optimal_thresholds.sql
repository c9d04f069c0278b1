SELECT model_name,
       first(threshold ORDER BY f1 DESC, threshold) AS t_f1, max(f1) AS best_f1,
       first(threshold ORDER BY simulated_profit DESC, threshold) AS t_profit,
       max(simulated_profit) AS best_profit,
       first(threshold ORDER BY intended_profit DESC, threshold) AS t_intended,
       max(intended_profit) AS best_intended_profit
FROM {threshold_sweep}
GROUP BY model_name
