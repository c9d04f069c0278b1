-- The size and the rank-sum AUC of each "grp" of "scored", which the including statement defines.
SELECT grp, count(*) AS loans, sum(is_default)::BIGINT AS defaults,
       (sum(midrank * is_default) - defaults * (defaults + 1) / 2)
           / nullif(defaults * (count(*) - defaults), 0) AS auc,
       avg(rate_from_top) FILTER (is_default = 1) AS average_precision,
       avg(score) AS mean_score
FROM (
    SELECT *,
           rank() OVER (PARTITION BY grp ORDER BY score)
               + (count(*) OVER (PARTITION BY grp, score) - 1) / 2 AS midrank,
           avg(is_default) OVER (PARTITION BY grp ORDER BY score DESC) AS rate_from_top
    FROM scored
)
GROUP BY grp
