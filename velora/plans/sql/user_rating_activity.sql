WITH cur AS (
  SELECT user_id, movie_id, rating, timestamp FROM film_ratings WHERE rating IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY timestamp DESC, rating DESC) = 1)
SELECT user_id, count(*) AS num_ratings, avg(rating) AS mean_rating, min(timestamp) AS first_rated, max(timestamp) AS last_rated
FROM cur GROUP BY user_id
