SELECT date_trunc('month', submitted_at AT TIME ZONE 'UTC')::DATE AS month_start, feature,
       count(*) AS submissions, avg(x) AS mean_value, (mean_value - mean) / divisor AS scaled_mean,
       abs(scaled_mean) >= 0.1 AS is_shifted
FROM {submission_feature_values} JOIN {valid_submissions} USING (submission_id)
JOIN {scaler_statistics} USING (feature)
GROUP BY month_start, feature, mean, divisor
