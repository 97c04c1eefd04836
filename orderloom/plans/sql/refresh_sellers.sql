SELECT * EXCLUDE (record_id, load_date) FROM ${seller_records} QUALIFY load_date = max(load_date) OVER ()
