-- Every scorecard's verdict on each "id" of "inputs", which the including statement defines.
SELECT id, scorecard_id, threshold,
       intercept + coalesce(sum(
           weight * (coalesce(x, 0) - center) / CASE WHEN spread = 0 THEN 1 ELSE spread END
           ORDER BY term_id
       ), 0) AS z,
       1 / (1 + exp(-z)) AS p,
       CASE WHEN p < 0.2 THEN 'LOW RISK' WHEN p < 0.4 THEN 'MEDIUM RISK'
            WHEN p < 0.6 THEN 'HIGH RISK' ELSE 'VERY HIGH RISK' END AS risk_band,
       CASE WHEN p >= threshold THEN 'REJECT' ELSE 'APPROVE' END AS decision
FROM (
    SELECT id, unnest((SELECT list(scorecard_id) FROM scorecards)) AS scorecard_id
    FROM (SELECT DISTINCT id FROM inputs)
)
JOIN scorecards USING (scorecard_id)
LEFT JOIN scorecard_terms USING (scorecard_id)
LEFT JOIN inputs USING (id, feature)
GROUP BY id, scorecard_id, intercept, threshold
