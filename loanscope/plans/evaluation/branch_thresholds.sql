WITH scored AS (
    SELECT struct_pack(model_name, branch_id) AS grp, y_prob AS score, is_default
    FROM {usable_scores}
), profits AS (
    SELECT struct_pack(model_name, branch_id) AS grp,
           first(threshold ORDER BY profit DESC, threshold) AS local_threshold,
           max(profit) AS local_profit, max(profit) FILTER (threshold = t_intended) AS global_profit
    FROM (
        SELECT model_name, branch_id, threshold, sum(earned)::BIGINT AS profit
        FROM {decisions_at_cutoffs} GROUP BY ALL
    ) JOIN {optimal_thresholds} USING (model_name)
    GROUP BY model_name, branch_id
)
SELECT unnest(profits.grp), channel_type, loans, defaults, auc, profits.* EXCLUDE (grp)
FROM {auc_by_group} AS ranking
JOIN profits ON ranking.grp IS NOT DISTINCT FROM profits.grp
LEFT JOIN branches ON branches.branch_id = profits.grp.branch_id
