SELECT unnest(['f1', 'precision', 'recall', 'approval_rate', 'profit_thousands']) AS metric,
       threshold, model_name,
       unnest([f1, "precision", recall, approval_rate, simulated_profit / 1000]) AS value,
       is_best_f1, is_best_profit
FROM {best_model_evaluation}
