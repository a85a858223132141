WITH ru AS (SELECT DISTINCT * FROM rides),
ends AS (
  SELECT ride_id, 'start' AS direction, start_station_id AS station_id, start_station_name AS name,
         CAST(start_station_latitude AS DOUBLE) AS lat, CAST(start_station_longitude AS DOUBLE) AS lon, starttime AS ts
  FROM ru
  UNION ALL
  SELECT ride_id, 'end', end_station_id, end_station_name,
         CAST(end_station_latitude AS DOUBLE), CAST(end_station_longitude AS DOUBLE), stoptime
  FROM ru)
SELECT direction, station_id, lat, lon, count(*) AS trips FROM ends
WHERE station_id IS NOT NULL OR lat IS NOT NULL OR lon IS NOT NULL
GROUP BY direction, station_id, lat, lon
