WITH sent AS (SELECT * EXCLUDE record_id FROM ${review_records}),
     seen AS (SELECT DATE '0001-01-01' AS load_date, * FROM ${loaded_reviews} UNION ALL SELECT * FROM sent)
SELECT *
FROM sent
WHERE NOT EXISTS (
    SELECT 1
    FROM seen
    WHERE seen.load_date < sent.load_date
      AND seen.review_id = sent.review_id
      AND seen.order_id = sent.order_id
      AND seen.review_score = sent.review_score
      AND seen.review_comment_title = sent.review_comment_title
      AND seen.review_creation_date = sent.review_creation_date
      AND seen.review_answer_timestamp = sent.review_answer_timestamp
)
