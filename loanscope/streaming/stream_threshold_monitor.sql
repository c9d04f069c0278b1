WITH windowed AS (
    SELECT *, to_timestamp((floor(epoch_us(scored_at) / 604800e6) - unnest(range(4))) * 604800)
                  AS window_start
    FROM {decisions_at_cutoffs}
)
SELECT model_name, window_start, threshold,
       count(*) FILTER (flagged AND is_default = 1) AS tp,
       count(*) FILTER (flagged AND is_default = 0) AS fp,
       count(*) FILTER (NOT flagged AND is_default = 1) AS fn,
       count(*) FILTER (NOT flagged AND is_default = 0) AS tn,
       sum(earned)::BIGINT AS intended_profit
FROM windowed GROUP BY ALL
