SELECT * EXCLUDE record_id FROM ${review_records}
