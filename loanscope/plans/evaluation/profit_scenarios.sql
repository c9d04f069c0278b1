SELECT model_name, gain, loss, threshold, gain * tn - loss * fn AS profit,
       (fn + tn) / (tp + fp + fn + tn) AS approval_rate
FROM (
    SELECT *, unnest([1000, 2000, 5000, 10000]) AS loss
    FROM (SELECT *, unnest([250, 500, 1000]) AS gain FROM {threshold_sweep})
)
QUALIFY row_number() OVER (PARTITION BY model_name, gain, loss ORDER BY profit DESC, threshold) = 1
