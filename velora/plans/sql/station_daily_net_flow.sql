WITH ru AS (SELECT DISTINCT * FROM rides),
ends AS (
  SELECT ride_id, 'start' AS direction, start_station_id AS station_id, start_station_name AS name,
         CAST(start_station_latitude AS DOUBLE) AS lat, CAST(start_station_longitude AS DOUBLE) AS lon, starttime AS ts
  FROM ru
  UNION ALL
  SELECT ride_id, 'end', end_station_id, end_station_name,
         CAST(end_station_latitude AS DOUBLE), CAST(end_station_longitude AS DOUBLE), stoptime
  FROM ru),
ce AS (SELECT direction, station_id, lat, lon, ts, CAST(ts AS DATE) AS day, CASE WHEN ts IS NULL THEN NULL WHEN hour(ts) BETWEEN 6 AND 11 THEN 'morning' WHEN hour(ts) BETWEEN 12 AND 17 THEN 'afternoon' WHEN hour(ts) BETWEEN 18 AND 23 THEN 'evening' ELSE 'night' END AS daypart
  FROM ends WHERE station_id IS NOT NULL AND ts IS NOT NULL)
SELECT station_id, day, count(*) FILTER (WHERE direction = 'start') AS departures,
       count(*) FILTER (WHERE direction = 'end') AS arrivals,
       count(*) FILTER (WHERE direction = 'end') - count(*) FILTER (WHERE direction = 'start') AS net
FROM ce GROUP BY station_id, day
