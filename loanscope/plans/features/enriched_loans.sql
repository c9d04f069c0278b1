SELECT application_id,
       loan_amount::DOUBLE / nullif(annual_income::DOUBLE + 1, 0) AS loan_to_income_ratio,
       loan_amount::DOUBLE / nullif(loan_term, 0) AS monthly_payment_est,
       monthly_payment_est * 12 / nullif(annual_income::DOUBLE + 1, 0) AS payment_to_income_ratio,
       CASE WHEN isfinite(dti_ratio) THEN dti_ratio * num_credit_lines END AS credit_util_proxy,
       ((delinq_2yrs > 0) IS TRUE)::INT AS has_delinquency,
       ((dti_ratio > 0.43 AND NOT isnan(dti_ratio)) IS TRUE)::INT AS high_dti,
       ((num_inquiries >= 3) IS TRUE)::INT AS multiple_inquiries,
       ((employment_years < 2) IS TRUE)::INT AS short_employment,
       CASE WHEN annual_income >= 0 THEN ln(1 + annual_income::DOUBLE) END AS log_annual_income,
       CASE WHEN loan_amount >= 0 THEN ln(1 + loan_amount::DOUBLE) END AS log_loan_amount,
       CASE WHEN credit_score BETWEEN 300 AND 579 THEN 'Poor'
            WHEN credit_score BETWEEN 580 AND 669 THEN 'Fair'
            WHEN credit_score BETWEEN 670 AND 739 THEN 'Good'
            WHEN credit_score BETWEEN 740 AND 799 THEN 'VeryGood'
            WHEN credit_score BETWEEN 800 AND 850 THEN 'Exceptional'
            ELSE 'nan' END AS credit_band,
       CASE WHEN age BETWEEN 21 AND 30 THEN '20s' WHEN age BETWEEN 31 AND 40 THEN '30s'
            WHEN age BETWEEN 41 AND 50 THEN '40s' WHEN age BETWEEN 51 AND 70 THEN '50+'
            ELSE 'nan' END AS age_group
FROM loans
