WITH cur AS (
  SELECT user_id, movie_id, rating, timestamp FROM film_ratings WHERE rating IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY timestamp DESC, rating DESC) = 1),
fs AS (SELECT movie_id, avg(rating) AS mean_rating, count(*) AS num_ratings FROM cur GROUP BY movie_id),
t AS (SELECT arg_min(rating, user_id) AS t FROM cur WHERE movie_id = 589 HAVING count(*) > 0),
s AS (SELECT fs.movie_id, f.title, (fs.mean_rating * t.t) / (abs(fs.mean_rating) * abs(t.t)) AS similarity
      FROM fs JOIN films f ON f.movie_id = fs.movie_id CROSS JOIN t),
r AS (SELECT *, row_number() OVER (ORDER BY similarity DESC NULLS LAST, movie_id) AS rank FROM s)
SELECT CAST(rank AS INTEGER) AS rank, movie_id, title, similarity FROM r WHERE rank <= 10
