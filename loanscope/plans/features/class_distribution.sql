SELECT is_default, class_name, count(application_id) AS loans,
       (sum(count(application_id)) OVER ())::BIGINT AS total_loans,
       count(application_id) / nullif(total_loans, 0) AS share
FROM (VALUES (0, 'No Default'), (1, 'Default')) AS classes (is_default, class_name)
LEFT JOIN {valid_loans} USING (is_default)
GROUP BY is_default, class_name
