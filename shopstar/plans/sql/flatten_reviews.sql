SELECT id AS produto_id, r.rating, r.comment, r.date AS review_date, r.reviewerName AS reviewer_name,
       r.reviewerEmail AS reviewer_email
FROM (SELECT id, unnest(reviews) AS r FROM (SELECT DISTINCT * FROM products))
