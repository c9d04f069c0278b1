WITH scored AS (
    SELECT struct_pack(
               model_name, month_start := date_trunc('month', scored_at AT TIME ZONE 'UTC')::DATE
           ) AS grp,
           y_prob AS score, is_default
    FROM {usable_scores}
)
SELECT unnest(grp), loans, defaults, mean_score AS mean_prob, auc, average_precision
FROM {auc_by_group}
