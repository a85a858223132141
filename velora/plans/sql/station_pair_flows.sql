WITH ru AS (SELECT DISTINCT * FROM rides)
SELECT start_station_id, end_station_id, count(*) AS trips FROM ru
WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL GROUP BY ALL
