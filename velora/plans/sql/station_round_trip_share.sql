WITH ru AS (SELECT DISTINCT * FROM rides)
SELECT start_station_id AS station_id, count(*) AS rides,
       count(*) FILTER (WHERE end_station_id = start_station_id) AS round_trips,
       count(*) FILTER (WHERE end_station_id = start_station_id) / count(*) AS share
FROM ru WHERE start_station_id IS NOT NULL GROUP BY ALL
