WITH cur AS (
  SELECT user_id, movie_id, rating, timestamp FROM film_ratings WHERE rating IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY timestamp DESC, rating DESC) = 1),
sp AS (SELECT *, CASE WHEN CAST(('0x' || substr(md5(concat_ws(':', '42', user_id, movie_id)), 1, 8)) AS BIGINT) % 100 < 80
                      THEN 'train' ELSE 'test' END AS split FROM cur)
SELECT user_id, movie_id, rating, (SELECT avg(rating) FROM sp WHERE split = 'train') AS prediction FROM sp WHERE split = 'test'
