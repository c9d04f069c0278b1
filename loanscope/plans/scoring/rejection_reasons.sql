SELECT submission_id,
       (row_number() OVER (PARTITION BY submission_id ORDER BY contribution DESC, term_id))::INT
           AS reason_no,
       feature, contribution
FROM {current_terms} JOIN {applicant_batch_scoring} USING (submission_id)
WHERE decision = 'REJECT' AND NOT is_filled AND contribution > 0
QUALIFY reason_no <= 3
