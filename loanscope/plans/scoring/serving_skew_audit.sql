WITH faults AS (SELECT unnest(['no_indicators', 'no_scaling', 'both']) AS fault),
     terms AS (
    SELECT *, CASE WHEN feature ~ '(home_ownership|loan_purpose|credit_band|age_group)_.*'
                   THEN 0 ELSE value END AS lost
    FROM {current_terms}
), sums AS (
    SELECT p, decision, threshold_used, unnest(['no_indicators', 'no_scaling', 'both']) AS fault,
           unnest([sum(weight * (lost - center) / divisor),
                   sum(weight * value),
                   sum(weight * lost)])
               AS total
    FROM {current_verdicts} LEFT JOIN terms USING (submission_id)
    GROUP BY submission_id, p, decision, threshold_used
), faulty AS (
    SELECT *, 1 / (1 + exp(-(SELECT intercept FROM {current_scorecard}) - coalesce(total, 0))) AS q
    FROM sums
)
SELECT fault, count(q) AS submissions,
       count(*) FILTER (decision = 'APPROVE' AND q >= threshold_used) AS wrongly_rejected,
       count(*) FILTER (decision = 'REJECT' AND q < threshold_used) AS wrongly_approved,
       count(*) FILTER ((p < 0.2) != (q < 0.2) OR (p < 0.4) != (q < 0.4) OR (p < 0.6) != (q < 0.6))
           AS band_changes,
       avg(abs(p - q)) AS mean_abs_shift
FROM faults LEFT JOIN faulty USING (fault)
GROUP BY fault
