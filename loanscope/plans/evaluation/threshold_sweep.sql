WITH cells AS (
    SELECT model_name, threshold,
           count(*) FILTER (flagged AND is_default = 1) AS tp,
           count(*) FILTER (flagged AND is_default = 0) AS fp,
           count(*) FILTER (NOT flagged AND is_default = 1) AS fn,
           count(*) FILTER (NOT flagged AND is_default = 0) AS tn,
           tp / (tp + fp + 1e-9) AS p, tp / (tp + fn + 1e-9) AS r
    FROM {decisions_at_cutoffs}
    GROUP BY model_name, threshold
)
SELECT * EXCLUDE (p, r), round_even(p, 3) AS "precision", round_even(r, 3) AS recall,
       round_even(2 * p * r / (p + r + 1e-9), 3) AS f1,
       round_even(1000 * (fn + tn) / (tp + fp + fn + tn), 0) / 1000 AS approval_rate,
       500 * (fp + tn) - 2000 * tp AS simulated_profit, 500 * tn - 2000 * fn AS intended_profit
FROM cells
