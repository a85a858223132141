WITH cur AS (
  SELECT user_id, movie_id, rating, timestamp FROM film_ratings WHERE rating IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY timestamp DESC, rating DESC) = 1),
fs AS (SELECT movie_id, avg(rating) AS mean_rating, count(*) AS num_ratings FROM cur GROUP BY movie_id),
fg AS (
  SELECT movie_id, title, unnest(list_distinct(list_filter(string_split(genres, '|'), lambda t: t <> ''))) AS genre
  FROM films),
gfs AS (SELECT fg.genre, fg.movie_id, fg.title, fs.mean_rating, fs.num_ratings FROM fg JOIN fs ON fs.movie_id = fg.movie_id WHERE fs.num_ratings > 10)
SELECT genre, movie_id, title, mean_rating, num_ratings FROM gfs
