SELECT model_name, point_no, score,
       CASE WHEN point_no = 0 THEN 1 ELSE tp / (tp + fp) END AS "precision",
       CASE WHEN point_no = 0 THEN 0 ELSE tpr END AS recall
FROM {roc_points}
