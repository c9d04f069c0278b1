SELECT application_id, submission_id, submitted_at,
       count(*) OVER (PARTITION BY application_id) AS versions,
       default_probability, risk_band, decision, threshold_used
FROM {current_verdicts}
QUALIFY row_number() OVER (
    PARTITION BY application_id ORDER BY submitted_at DESC, submission_id DESC
) = 1
