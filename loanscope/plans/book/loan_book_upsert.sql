WITH winners AS (
    SELECT * EXCLUDE (line_id, delivered_at) FROM {well_formed_records}
    QUALIFY row_number() OVER (
        PARTITION BY application_id ORDER BY delivered_at DESC, line_id DESC
    ) = 1
)
SELECT *, 'kept' AS action FROM loans ANTI JOIN winners USING (application_id)
UNION ALL BY NAME
SELECT winners.*, branch_id, applied_at,
       CASE WHEN loans.application_id IS NULL THEN 'inserted' ELSE 'replaced' END AS action
FROM winners LEFT JOIN loans ON winners.application_id = loans.application_id
