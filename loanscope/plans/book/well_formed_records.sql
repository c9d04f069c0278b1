WITH split AS (
    SELECT line_id, delivered_at,
           [CASE WHEN field LIKE '"%' THEN nullif(replace(field[2:-2], '""', '"'), '')
                 ELSE nullif(field, '') END
            FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS f
    FROM loan_csv_lines
    WHERE line_no != 1 AND regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){14}')
)
SELECT line_id, delivered_at,
       try_cast(f[1] AS BIGINT) AS application_id, try_cast(f[2] AS INT) AS age,
       try_cast(f[3] AS BIGINT) AS annual_income, try_cast(f[4] AS BIGINT) AS loan_amount,
       try_cast(f[5] AS INT) AS loan_term, try_cast(f[6] AS INT) AS credit_score,
       try_cast(f[7] AS INT) AS num_credit_lines, try_cast(f[8] AS INT) AS delinq_2yrs,
       try_cast(f[9] AS DOUBLE) AS dti_ratio, try_cast(f[10] AS DOUBLE) AS employment_years,
       f[11] AS home_ownership, f[12] AS loan_purpose,
       try_cast(f[13] AS INT) AS num_inquiries, try_cast(f[14] AS INT) AS is_default
FROM split
WHERE f[1] IS NOT NULL
  AND [x FOR x IN f[1:8] || f[13:14] IF NOT regexp_full_match(x, '[+-]?[0-9]+')] = []
  AND [x FOR x IN [f[1], f[3], f[4]] IF x IS NOT NULL AND try_cast(x AS BIGINT) IS NULL] = []
  AND [x FOR x IN [f[2]] || f[5:8] || f[13:14] IF x IS NOT NULL AND try_cast(x AS INT) IS NULL] = []
  AND [x FOR x IN f[9:10]
       IF NOT regexp_full_match(x, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
          OR x IS NOT NULL AND isfinite(try_cast(x AS DOUBLE)) IS NOT TRUE] = []
