WITH cur AS (
  SELECT user_id, movie_id, rating, timestamp FROM film_ratings WHERE rating IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY timestamp DESC, rating DESC) = 1),
fg AS (SELECT DISTINCT movie_id, unnest(list_filter(string_split(genres, '|'), lambda t: t <> '')) AS genre FROM films)
SELECT genre, year(DATE '1970-01-01' + CAST(floor(timestamp / 86400) AS INTEGER)) AS year,
       count(DISTINCT movie_id) AS films, count(*) AS num_ratings, avg(rating) AS mean_rating
FROM fg JOIN cur USING (movie_id) GROUP BY ALL
