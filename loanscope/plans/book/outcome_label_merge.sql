WITH winners AS (
    SELECT application_id, outcome_id, is_default AS reported,
           count(*) OVER (PARTITION BY application_id) AS n
    FROM (SELECT DISTINCT * FROM loan_outcomes WHERE is_default IN (0, 1))
    QUALIFY row_number() OVER (
        PARTITION BY application_id ORDER BY reported_at DESC, outcome_id DESC
    ) = 1
)
SELECT application_id, loans.is_default AS old_label,
       coalesce(reported, loans.is_default) AS is_default, outcome_id, coalesce(n, 0) AS reports,
       CASE WHEN n IS NULL THEN 'kept' WHEN reported = loans.is_default THEN 'confirmed'
            ELSE 'updated' END AS action
FROM loans LEFT JOIN winners USING (application_id)
