WITH source AS (SELECT struct_pack(application_id, is_default) AS row_key, * FROM {valid_loans})
SELECT unnest(row_key), * EXCLUDE (row_key) FROM {features_of_source}
