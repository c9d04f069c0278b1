WITH clipped AS (
    SELECT *,
           CASE WHEN credit_score < 300 THEN 300 WHEN credit_score > 850 THEN 850
                ELSE credit_score END AS score,
           CASE WHEN isnan(dti_ratio) THEN NULL WHEN dti_ratio < 0.05 THEN 0.05
                WHEN dti_ratio > 0.95 THEN 0.95 ELSE dti_ratio END AS dti,
           CASE WHEN isnan(employment_years) THEN NULL WHEN employment_years < 0 THEN 0
                WHEN employment_years > 40 THEN 40 ELSE employment_years END AS years
    FROM loans
)
SELECT application_id, score AS credit_score, dti AS dti_ratio, years AS employment_years,
       trunc(years)::INT AS whole_years,
       ((score != clipped.credit_score) IS TRUE)::INT + ((dti != clipped.dti_ratio) IS TRUE)::INT
           + ((years != clipped.employment_years) IS TRUE)::INT AS clipped_values
FROM clipped
