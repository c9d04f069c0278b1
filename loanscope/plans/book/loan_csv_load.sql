SELECT * EXCLUDE (line_id, delivered_at) FROM {well_formed_records}
