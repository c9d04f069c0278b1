FROM (
    SELECT submission_id, feature, (x - mean) / divisor AS scaled
    FROM {submission_feature_values} JOIN {scaler_statistics} USING (feature)
) PIVOT (first(scaled) FOR feature IN (
    'age', 'annual_income', 'loan_amount', 'loan_term', 'credit_score', 'num_credit_lines',
    'delinq_2yrs', 'dti_ratio', 'employment_years', 'num_inquiries', 'loan_to_income_ratio',
    'monthly_payment_est', 'payment_to_income_ratio', 'credit_util_proxy', 'has_delinquency',
    'high_dti', 'multiple_inquiries', 'short_employment', 'log_annual_income', 'log_loan_amount',
    'home_ownership_own', 'home_ownership_rent', 'loan_purpose_home_improvement',
    'loan_purpose_major_purchase', 'loan_purpose_medical', 'loan_purpose_other', 'credit_band_fair',
    'credit_band_good', 'credit_band_poor', 'credit_band_verygood', 'age_group_30s',
    'age_group_40s', 'age_group_50_plus'
))
