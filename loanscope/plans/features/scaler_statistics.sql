SELECT feature, count(*) AS loans, avg(x) AS mean,
       CASE WHEN min(x) = max(x) THEN 0 ELSE stddev_pop(x) END AS std,
       CASE WHEN min(x) = max(x) THEN 1 ELSE stddev_pop(x) END AS divisor
FROM {loan_feature_values}
GROUP BY feature
