SELECT * FROM loans ORDER BY application_id LIMIT 5
