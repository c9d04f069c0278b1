WITH ranked AS (
    SELECT *, count(*) OVER model AS n, nullif(sum(is_default) OVER model, 0) AS d,
           row_number() OVER (PARTITION BY model_name ORDER BY y_prob DESC, application_id) AS r
    FROM {usable_scores}
    WINDOW model AS (PARTITION BY model_name)
)
SELECT model_name, (10 * (r - 1) // n + 1)::INT AS decile, count(*) AS loans,
       sum(is_default)::BIGINT AS defaults, min(y_prob) AS min_prob, max(y_prob) AS max_prob,
       sum(sum(is_default)) OVER (PARTITION BY model_name ORDER BY min(r)) / d AS captured_share,
       avg(is_default) / (d / n) AS lift
FROM ranked
GROUP BY model_name, decile, n, d
