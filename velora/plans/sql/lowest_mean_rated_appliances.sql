WITH rv AS (SELECT DISTINCT * FROM appliance_reviews), pm AS (SELECT DISTINCT ON (asin) asin, title FROM appliance_meta ORDER BY asin),
it AS (SELECT item, count(*) AS reviews, avg(rating) AS mean_rating FROM rv WHERE rating IS NOT NULL GROUP BY item HAVING count(*) > 10),
r AS (SELECT it.*, pm.title, row_number() OVER (ORDER BY mean_rating, item) AS rank FROM it LEFT JOIN pm ON pm.asin = it.item)
SELECT CAST(rank AS INTEGER) AS rank, item, title, mean_rating, reviews FROM r WHERE rank <= 10
