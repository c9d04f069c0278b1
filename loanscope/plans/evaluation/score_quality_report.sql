WITH faults AS (
    SELECT *, y_prob IS NULL OR isnan(y_prob) AS missing,
           NOT missing AND (y_prob < 0 OR y_prob > 1) AS outside,
           is_default IS NULL OR is_default NOT IN (0, 1) AS unlabelled,
           NOT (missing OR outside OR unlabelled) AS sound
    FROM holdout_scores
), models AS (
    SELECT model_name, count(*) AS scores, count(*) FILTER (missing) AS missing_probs,
           count(*) FILTER (outside) AS out_of_range, count(*) FILTER (unlabelled) AS bad_labels,
           count(*) FILTER (sound) AS usable,
           (SELECT count(DISTINCT application_id) FROM faults) - count(DISTINCT application_id)
               AS unscored_loans,
           min(y_prob) FILTER (sound) AS min_prob, max(y_prob) FILTER (sound) AS max_prob
    FROM faults GROUP BY model_name
)
SELECT *, usable = scores AND unscored_loans = 0 AS passed FROM models
