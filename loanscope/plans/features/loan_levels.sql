-- Every category, band and flag of every loan as text. Null categories are left out.
FROM (
    SELECT application_id, home_ownership, loan_purpose, credit_band, age_group,
           COLUMNS(['has_delinquency', 'high_dti',
                    'multiple_inquiries', 'short_employment'])::VARCHAR
    FROM loans JOIN {enriched_loans} USING (application_id)
) UNPIVOT (level FOR column_name IN (COLUMNS(* EXCLUDE (application_id))))
