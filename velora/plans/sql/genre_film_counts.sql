WITH fg AS (
  SELECT movie_id, title, unnest(list_distinct(list_filter(string_split(genres, '|'), lambda t: t <> ''))) AS genre
  FROM films)
SELECT genre, count(DISTINCT movie_id) AS films FROM fg WHERE genre IN ('Drama', 'Comedy', 'Musical') GROUP BY genre
