WITH banded AS (
    SELECT *, 1 + (y_prob >= 0.2)::INT + (y_prob >= 0.4)::INT + (y_prob >= 0.6)::INT AS band
    FROM {usable_scores}
), cells AS (
    SELECT model_name, count(*) AS n, unnest([1, 2, 3, 4]) AS band FROM banded GROUP BY model_name
)
SELECT model_name, ['LOW RISK', 'MEDIUM RISK', 'HIGH RISK', 'VERY HIGH RISK'][band] AS risk_band,
       count(y_prob) AS loans, count(*) FILTER (is_default = 1) AS defaults,
       count(y_prob) / n AS loan_share, avg(is_default) AS default_rate, avg(y_prob) AS mean_prob
FROM cells LEFT JOIN banded USING (model_name, band)
GROUP BY model_name, band, n
