WITH fg AS (
  SELECT movie_id, title, unnest(list_distinct(list_filter(string_split(genres, '|'), lambda t: t <> ''))) AS genre
  FROM films)
SELECT movie_id, title, genre FROM fg
