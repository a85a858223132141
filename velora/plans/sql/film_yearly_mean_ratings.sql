WITH cur AS (
  SELECT user_id, movie_id, rating, timestamp FROM film_ratings WHERE rating IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY timestamp DESC, rating DESC) = 1)
SELECT movie_id, year(DATE '1970-01-01' + CAST(floor(timestamp / 86400) AS INTEGER)) AS year, count(*) AS num_ratings, avg(rating) AS mean_rating
FROM cur GROUP BY ALL
