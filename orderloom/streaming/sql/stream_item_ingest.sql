SELECT DISTINCT * EXCLUDE (record_id, load_date) FROM ${priced_line_records}
