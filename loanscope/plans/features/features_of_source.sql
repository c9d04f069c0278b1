-- The 33 features of each row of "source", which the including statement defines with a "row_key".
SELECT row_key, age, annual_income, loan_amount, loan_term, credit_score, num_credit_lines,
       delinq_2yrs, dti_ratio, employment_years, num_inquiries,
       loan_amount::DOUBLE / (annual_income::DOUBLE + 1) AS loan_to_income_ratio,
       loan_amount::DOUBLE / loan_term AS monthly_payment_est,
       monthly_payment_est * 12 / (annual_income::DOUBLE + 1) AS payment_to_income_ratio,
       dti_ratio * num_credit_lines AS credit_util_proxy,
       (delinq_2yrs > 0)::INT AS has_delinquency,
       (dti_ratio > 0.43)::INT AS high_dti,
       (num_inquiries >= 3)::INT AS multiple_inquiries,
       (employment_years < 2)::INT AS short_employment,
       ln(1 + annual_income::DOUBLE) AS log_annual_income,
       ln(1 + loan_amount::DOUBLE) AS log_loan_amount,
       (home_ownership = 'OWN')::INT AS home_ownership_own,
       (home_ownership = 'RENT')::INT AS home_ownership_rent,
       (loan_purpose = 'home_improvement')::INT AS loan_purpose_home_improvement,
       (loan_purpose = 'major_purchase')::INT AS loan_purpose_major_purchase,
       (loan_purpose = 'medical')::INT AS loan_purpose_medical,
       (loan_purpose = 'other')::INT AS loan_purpose_other,
       (credit_score BETWEEN 580 AND 669)::INT AS credit_band_fair,
       (credit_score BETWEEN 670 AND 739)::INT AS credit_band_good,
       (credit_score BETWEEN 300 AND 579)::INT AS credit_band_poor,
       (credit_score BETWEEN 740 AND 799)::INT AS credit_band_verygood,
       (age BETWEEN 31 AND 40)::INT AS age_group_30s,
       (age BETWEEN 41 AND 50)::INT AS age_group_40s,
       (age BETWEEN 51 AND 70)::INT AS age_group_50_plus
FROM source
