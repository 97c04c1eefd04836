SELECT * EXCLUDE load_date FROM ${dated_lines}
