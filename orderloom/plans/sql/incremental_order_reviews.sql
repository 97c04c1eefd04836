-- A row is stored if no matching row came on an earlier date.
SELECT * EXCLUDE load_date
FROM (
    SELECT DATE '0001-01-01' AS load_date, * FROM ${loaded_reviews}
    UNION ALL
    SELECT * EXCLUDE record_id FROM ${review_records}
)
QUALIFY load_date = min(load_date) OVER (
    PARTITION BY review_id, order_id, review_score, review_comment_title, review_creation_date, review_answer_timestamp
)
