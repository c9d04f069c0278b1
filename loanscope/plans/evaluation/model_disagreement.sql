WITH decided AS (
    SELECT *, CASE WHEN y_prob >= t_intended THEN 'REJECT' ELSE 'APPROVE' END AS decision
    FROM {usable_scores} JOIN {optimal_thresholds} USING (model_name)
), cells AS (
    SELECT a.model_name AS model_a, b.model_name AS model_b, a.is_default,
           [a.decision, b.decision] AS decisions,
           unnest(['APPROVE', 'APPROVE', 'REJECT', 'REJECT']) AS decision_a,
           unnest(['APPROVE', 'REJECT', 'APPROVE', 'REJECT']) AS decision_b
    FROM decided AS a
    JOIN decided AS b ON a.application_id = b.application_id AND a.model_name < b.model_name
)
SELECT model_a, model_b, decision_a, decision_b,
       count(*) FILTER (decisions = [decision_a, decision_b]) AS loans,
       count(*) FILTER (decisions = [decision_a, decision_b] AND is_default = 1) AS defaults,
       avg(is_default) FILTER (decisions = [decision_a, decision_b]) AS default_rate
FROM cells GROUP BY ALL
