WITH scored AS (SELECT model_name AS grp, y_prob AS score, is_default FROM {usable_scores})
SELECT grp AS model_name, loans, defaults, auc, average_precision,
       auc IS NOT NULL AND row_number() OVER (
           ORDER BY auc DESC NULLS LAST, grp != 'Logistic Regression', grp != 'Random Forest',
                    grp != 'Gradient Boosting', grp
       ) = 1 AS is_best
FROM {auc_by_group}
