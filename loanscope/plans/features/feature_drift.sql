WITH trained AS (
    FROM {loan_feature_values} WHERE feature IN (SELECT column_name FROM (DESCRIBE loans))
), deciles AS (
    SELECT feature, [xs[(j * len(xs) + 9) // 10] FOR j IN range(1, 10)] AS edges
    FROM (SELECT feature, list(x ORDER BY x) AS xs FROM trained GROUP BY feature)
), expected AS (
    SELECT feature, count(*) AS n, histogram(len([e FOR e IN edges IF e < x])) AS loan_bins
    FROM trained JOIN deciles USING (feature) GROUP BY feature
), actual AS (
    SELECT feature, date_trunc('month', submitted_at AT TIME ZONE 'UTC')::DATE AS month_start,
           count(*) AS submissions, histogram(len([e FOR e IN edges IF e < x])) AS month_bins
    FROM {submission_feature_values} JOIN {valid_submissions} USING (submission_id)
    JOIN deciles USING (feature)
    GROUP BY feature, month_start
), shares AS (
    SELECT *, greatest(coalesce(loan_bins[bin], 0) / n, 0.0001) AS e,
           greatest(coalesce(month_bins[bin], 0) / submissions, 0.0001) AS a
    FROM (SELECT *, unnest(range(10)) AS bin FROM actual JOIN expected USING (feature))
)
SELECT feature AS column_name, month_start, submissions, sum((a - e) * ln(a / e)) AS psi
FROM shares GROUP BY ALL
