WITH r AS (
    SELECT id AS produto_id, r.rating, r.date AS review_date
    FROM (SELECT id, unnest(reviews) AS r FROM (SELECT DISTINCT * FROM products))
)
SELECT produto_id, count(*) AS reviews, avg(rating) AS avg_rating,
       (count(*) FILTER (WHERE rating <= 2)) / NULLIF(count(rating), 0) AS low_share,
       min(review_date) AS first_review, max(review_date) AS last_review
FROM r GROUP BY produto_id
