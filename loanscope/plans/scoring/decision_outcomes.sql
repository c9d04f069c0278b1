WITH decisions AS (
    FROM {current_verdicts}
    QUALIFY row_number() OVER (
        PARTITION BY application_id ORDER BY submitted_at DESC, submission_id DESC
    ) = 1
), outcomes AS (
    SELECT application_id, first(is_default ORDER BY reported_at DESC, outcome_id DESC) AS outcome
    FROM loan_outcomes WHERE is_default IN (0, 1) GROUP BY application_id
)
SELECT coalesce(channel_type, 'unknown') AS channel_type, risk_band, decision,
       count(*) AS applications, count(outcome) AS with_outcome,
       count(*) FILTER (outcome = 1) AS defaults, avg(outcome) AS default_rate,
       sum(CASE WHEN decision = 'REJECT' OR outcome IS NULL THEN 0
                WHEN outcome = 0 THEN 500 ELSE -2000 END)::BIGINT AS profit
FROM decisions LEFT JOIN outcomes USING (application_id) LEFT JOIN branches USING (branch_id)
GROUP BY 1, 2, 3
