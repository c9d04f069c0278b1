SELECT DISTINCT submission_id, outcome_id, application_id, decision, is_default,
       ((epoch_us(reported_at) - epoch_us(submitted_at)) // 86400000000)::INT AS days_to_report,
       decision = 'REJECT' AND is_default = 1
           OR decision = 'APPROVE' AND is_default = 0 AS was_right
FROM {current_verdicts} JOIN loan_outcomes USING (application_id)
WHERE is_default IN (0, 1)
  AND epoch_us(reported_at) - epoch_us(submitted_at) BETWEEN 0 AND 365 * 86400000000
