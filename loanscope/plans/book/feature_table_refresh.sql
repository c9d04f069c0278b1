WITH old_table AS (SELECT application_id AS old_id FROM {feature_table_build}),
     merged AS (FROM {loan_book_upsert}),
     new_table AS (WITH loans AS (FROM merged) FROM {feature_table_build})
SELECT delivered.application_id,
       CASE WHEN old_id IS NULL THEN 'insert' WHEN new_table.application_id IS NULL THEN 'delete'
            ELSE 'replace' END AS action,
       new_table.* EXCLUDE (application_id)
FROM (SELECT application_id FROM merged WHERE action != 'kept') AS delivered
LEFT JOIN old_table ON old_id = delivered.application_id
LEFT JOIN new_table ON new_table.application_id = delivered.application_id
WHERE old_id IS NOT NULL OR new_table.application_id IS NOT NULL
