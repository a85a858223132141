WITH rv AS (SELECT DISTINCT * FROM appliance_reviews), pm AS (SELECT DISTINCT ON (asin) asin, title FROM appliance_meta ORDER BY asin),
it AS (SELECT item, count(*) AS reviews, avg(rating) AS mean_rating FROM rv WHERE rating IS NOT NULL GROUP BY item)
SELECT it.item, it.reviews, it.mean_rating, pm.title FROM it LEFT JOIN pm ON pm.asin = it.item
