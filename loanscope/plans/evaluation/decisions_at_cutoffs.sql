-- Each usable score once per cutoff.
SELECT *, round(0.1 + i * 0.05, 2)::DOUBLE AS threshold,
       y_prob >= 1e-1 + i * 5.000000000000002e-2 AS flagged,
       CASE WHEN flagged THEN 0 WHEN is_default = 0 THEN 500 ELSE -2000 END AS earned
FROM (SELECT *, unnest(range(16)) AS i FROM {usable_scores})
