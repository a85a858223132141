WITH cur AS (
  SELECT user_id, movie_id, rating, timestamp FROM film_ratings WHERE rating IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY timestamp DESC, rating DESC) = 1),
fs AS (SELECT movie_id, avg(rating) AS mean_rating, count(*) AS num_ratings FROM cur GROUP BY movie_id)
SELECT movie_id, mean_rating, num_ratings FROM fs
