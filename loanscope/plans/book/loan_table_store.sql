SELECT * EXCLUDE (branch_id, applied_at)
         REPLACE (nullif(home_ownership, '') AS home_ownership,
                  nullif(loan_purpose, '') AS loan_purpose),
       true AS was_reused
FROM loans
