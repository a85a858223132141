WITH priced AS (
    SELECT asin, any_value(brand) AS brand, any_value(regexp_extract_all(
        CASE WHEN regexp_full_match(price, '\$(\d{1,3}(,\d{3})+|\d+)(\.\d+)?(\s*-\s*\$(\d{1,3}(,\d{3})+|\d+)(\.\d+)?)?') THEN replace(price, ',', '') END,
        '\d+(\.\d+)?')::DOUBLE[]) AS amounts
    FROM appliance_meta GROUP BY asin),
products AS (SELECT asin, brand, list_avg(amounts) AS price FROM priced),
rated AS (
    SELECT item, count(*) AS n, sum(rating) AS stars FROM (SELECT DISTINCT * FROM appliance_reviews) WHERE rating IS NOT NULL GROUP BY item)
SELECT brand, count(*) AS products, count(price) AS priced_products, median(price) AS median_price,
    coalesce(sum(n), 0)::BIGINT AS reviews, sum(stars) / sum(n) AS mean_rating
FROM products LEFT JOIN rated ON item = asin GROUP BY brand
