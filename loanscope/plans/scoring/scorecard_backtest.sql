WITH inputs AS (SELECT application_id AS id, feature, x FROM {loan_feature_values}),
     scored AS (
    SELECT struct_pack(scorecard_id, segment := unnest([credit_band, 'all'])) AS grp,
           z AS score, is_default, decision
    FROM {verdicts_by_scorecard} JOIN loans ON id = application_id
    JOIN {enriched_loans} USING (application_id)
), approvals AS (
    SELECT grp, count(*) FILTER (decision = 'APPROVE') AS approved,
           count(*) FILTER (decision = 'APPROVE' AND is_default = 1) AS approved_defaults
    FROM scored GROUP BY grp
)
SELECT unnest(grp), loans, defaults, approved, approved_defaults,
       500 * (approved - approved_defaults) - 2000 * approved_defaults AS intended_profit, auc
FROM {auc_by_group} JOIN approvals USING (grp)
