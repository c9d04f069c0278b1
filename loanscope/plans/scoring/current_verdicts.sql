WITH inputs AS (SELECT submission_id AS id, feature, x FROM {submission_feature_values})
SELECT submissions.*, p, round(p, 4) AS default_probability, risk_band, decision,
       threshold AS threshold_used
FROM {valid_submissions} AS submissions JOIN {verdicts_by_scorecard} ON id = submission_id
WHERE scorecard_id = (SELECT scorecard_id FROM {current_scorecard})
