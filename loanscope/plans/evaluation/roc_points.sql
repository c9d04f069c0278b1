WITH counted AS (
    SELECT model_name, row_number() OVER downward AS point_no, y_prob AS score,
           (sum(sum(is_default)) OVER downward)::BIGINT AS tp,
           (sum(sum(1 - is_default)) OVER downward)::BIGINT AS fp
    FROM {usable_scores}
    GROUP BY model_name, y_prob
    WINDOW downward AS (PARTITION BY model_name ORDER BY y_prob DESC)
)
SELECT *, tp / nullif(max(tp) OVER model, 0) AS tpr, fp / nullif(max(fp) OVER model, 0) AS fpr,
       point_no IN (0, 1, max(point_no) OVER model)
           OR tp - lag(tp) OVER along != lead(tp) OVER along - tp
           OR fp - lag(fp) OVER along != lead(fp) OVER along - fp AS is_plotted
FROM (FROM counted UNION ALL SELECT DISTINCT model_name, 0, NULL, 0, 0 FROM counted)
WINDOW model AS (PARTITION BY model_name), along AS (PARTITION BY model_name ORDER BY point_no)
