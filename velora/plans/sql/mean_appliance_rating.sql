WITH rv AS (SELECT DISTINCT * FROM appliance_reviews)
SELECT avg(rating) AS mean_rating, count(rating) AS reviews FROM rv
