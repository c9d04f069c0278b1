WITH records AS (FROM {well_formed_records}),
     verdicts AS (
    WITH loans AS (SELECT * REPLACE (line_id AS application_id) FROM records)
    SELECT line_id, is_valid, is_default FROM loans JOIN {loan_validation} USING (application_id)
)
SELECT file_name, max(delivered_at) AS delivered_at,
       count(*) FILTER (line_no != 1 AND line_text != '') AS records,
       count(*) FILTER (line_no != 1 AND line_text != '' AND is_valid IS NULL) AS malformed,
       count(*) FILTER (NOT is_valid) AS invalid, count(*) FILTER (is_valid) AS loaded,
       count(*) FILTER (is_valid AND is_default = 1) AS defaults
FROM loan_csv_lines LEFT JOIN verdicts USING (line_id)
GROUP BY file_name
