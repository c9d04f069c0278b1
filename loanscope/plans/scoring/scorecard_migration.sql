WITH inputs AS (SELECT submission_id AS id, feature, x FROM {submission_feature_values})
SELECT scorecard_id, earlier.risk_band AS old_band, now.risk_band AS new_band,
       count(*) AS submissions,
       count(*) FILTER (earlier.decision = 'APPROVE' AND now.decision = 'REJECT') AS newly_rejected,
       count(*) FILTER (earlier.decision = 'REJECT' AND now.decision = 'APPROVE') AS newly_approved
FROM {verdicts_by_scorecard} AS earlier JOIN {current_verdicts} AS now ON id = submission_id
WHERE scorecard_id != (SELECT scorecard_id FROM {current_scorecard})
GROUP BY ALL
