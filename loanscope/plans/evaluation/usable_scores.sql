SELECT * FROM holdout_scores WHERE is_default IN (0, 1) AND y_prob >= 0 AND y_prob <= 1
