SELECT record_id,
       load_date,
       cells[1] AS review_id,
       cells[2] AS order_id,
       ints[3] AS review_score,
       cells[4] AS review_comment_title,
       cells[5] AS review_comment_message,
       times[6] AS review_creation_date,
       times[7] AS review_answer_timestamp
FROM ${record_values}
WHERE table_name = 'order_reviews'
