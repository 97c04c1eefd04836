SELECT review_id,
       order_id,
       review_score,
       review_comment_title,
       review_creation_date::DATE AS review_creation_date,
       review_answer_timestamp::DATE AS review_answer_timestamp
FROM ${loaded_reviews}
