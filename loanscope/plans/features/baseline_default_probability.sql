SELECT application_id, is_default,
       -4.5 + 0.02 * (700 - credit_score::DOUBLE) / 100 + 1.8 * dti_ratio
           + 0.5 * (delinq_2yrs > 0)::DOUBLE + 0.3 * (delinq_2yrs > 1)::DOUBLE
           - 0.3 * ln(annual_income / 50000 + 0.1) + 0.4 * ln(loan_amount / 10000 + 0.1)
           - 0.02 * employment_years + 0.1 * (home_ownership = 'RENT')::DOUBLE
           + 0.15 * num_inquiries::DOUBLE AS log_odds,
       1 / (1 + exp(-log_odds)) AS prob_default
FROM {valid_loans}
