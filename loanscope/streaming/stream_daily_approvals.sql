SELECT (submitted_at AT TIME ZONE 'UTC')::DATE AS day,
       coalesce(channel_type, 'unknown') AS channel_type, count(*) AS submissions,
       count(*) FILTER (epoch_us(received_at) - epoch_us(submitted_at) > 86400000000) AS late,
       count(*) FILTER (decision IS NULL) AS invalid,
       count(*) FILTER (decision = 'APPROVE') AS approved,
       count(*) FILTER (decision = 'REJECT') AS rejected,
       avg((decision = 'APPROVE')::INT) AS approval_rate
FROM (SELECT DISTINCT * FROM applications)
LEFT JOIN {applicant_batch_scoring} USING (submission_id)
LEFT JOIN branches USING (branch_id)
GROUP BY 1, 2
