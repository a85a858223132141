WITH cur AS (
  SELECT user_id, movie_id, rating, timestamp FROM film_ratings WHERE rating IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY timestamp DESC, rating DESC) = 1),
fg AS (
  SELECT movie_id, title, unnest(list_distinct(list_filter(string_split(genres, '|'), lambda t: t <> ''))) AS genre
  FROM films)
SELECT fg.genre, count(DISTINCT fg.movie_id) AS films, count(cur.rating) AS num_ratings, avg(cur.rating) AS mean_rating
FROM fg LEFT JOIN cur ON cur.movie_id = fg.movie_id GROUP BY fg.genre
