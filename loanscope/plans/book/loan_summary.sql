SELECT count(*) AS table_rows,
       (SELECT count(*) FROM (DESCRIBE loans))::INT AS table_columns,
       count(*) FILTER (is_default IN (0, 1)) AS labelled_rows,
       avg(is_default) FILTER (is_default IN (0, 1)) AS default_rate
FROM loans
