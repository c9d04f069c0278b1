-- The eight dashboard panels that need no fitted model.
SELECT 'classes' AS panel, class_name AS series, is_default::DOUBLE AS x, loans::DOUBLE AS y
FROM {class_distribution}
UNION ALL
SELECT column_name, class_name, bin_low, loans FROM {class_histograms}
UNION ALL
SELECT 'roc', model_name, fpr, tpr FROM {roc_points} WHERE is_plotted
UNION ALL
SELECT 'precision_recall', model_name, recall, "precision" FROM {precision_recall_points}
UNION ALL
SELECT 'confusion', actual, unnest([0, 1]), unnest([predicted_no_default, predicted_default])
FROM {decision_confusion}
UNION ALL
SELECT CASE metric WHEN 'profit_thousands' THEN 'profit' ELSE 'thresholds' END,
       metric, threshold, value
FROM {threshold_curves}
