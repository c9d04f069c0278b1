WITH cells AS (
    SELECT feature AS column_name, ['No Default', 'Default'][is_default + 1] AS class_name, x
    FROM {loan_feature_values}
    WHERE feature IN ('credit_score', 'dti_ratio')
), ranges AS (
    SELECT column_name, class_name,
           CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
           CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
    FROM cells GROUP BY ALL
), bins AS (
    SELECT column_name, class_name, j::INT AS bin_no, lo + j * ((hi - lo) / 40) AS bin_low,
           CASE WHEN j = 39 THEN hi ELSE lo + (j + 1) * ((hi - lo) / 40) END AS bin_high
    FROM (SELECT *, unnest(range(40)) AS j FROM ranges)
)
SELECT bins.*, count(x) AS loans
FROM bins LEFT JOIN cells
  ON bins.column_name = cells.column_name AND bins.class_name = cells.class_name
 AND x >= bin_low AND (x < bin_high OR bin_no = 39)
GROUP BY ALL
