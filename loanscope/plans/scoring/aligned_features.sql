SELECT submission_id,
       (row_number() OVER (PARTITION BY submission_id ORDER BY term_id))::INT AS slot,
       feature, value, is_filled
FROM {current_terms}
