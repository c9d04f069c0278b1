WITH source AS (SELECT submission_id AS row_key, * FROM {valid_submissions})
SELECT row_key AS submission_id, feature, x::DOUBLE AS x
FROM {features_of_source} UNPIVOT (x FOR feature IN (COLUMNS(* EXCLUDE (row_key))))
