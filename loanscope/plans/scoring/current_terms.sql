-- Each term of the current scorecard with each valid submission's value for it.
SELECT submission_id, term_id, feature, center, weight,
       CASE WHEN spread = 0 THEN 1 ELSE spread END AS divisor,
       coalesce(x, 0) AS value, x IS NULL AS is_filled,
       weight * (value - center) / divisor AS contribution
FROM (
    SELECT submission_id, (SELECT scorecard_id FROM {current_scorecard}) AS scorecard_id
    FROM {valid_submissions}
)
JOIN scorecard_terms USING (scorecard_id)
LEFT JOIN {submission_feature_values} USING (submission_id, feature)
