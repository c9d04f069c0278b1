SELECT submission_id, application_id, default_probability, risk_band, decision, threshold_used
FROM {current_verdicts}
