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
  FROM ends WHERE station_id IS NOT NULL AND ts IS NOT NULL),
dpm AS (
  SELECT direction, station_id, daypart, avg(trips) AS mean_trips FROM (
    SELECT direction, station_id, daypart, day, count(*) AS trips FROM ce GROUP BY direction, station_id, daypart, day) x
  GROUP BY direction, station_id, daypart),
coords AS (SELECT DISTINCT direction, station_id, lat, lon FROM ends WHERE station_id IS NOT NULL),
s AS (SELECT m.daypart, c.lat, c.lon, m.mean_trips AS mean_starts
      FROM dpm m LEFT JOIN coords c ON c.direction = m.direction AND c.station_id = m.station_id WHERE m.direction = 'start')
SELECT daypart, list({'lat': lat, 'lon': lon, 'mean_starts': mean_starts} ORDER BY lat NULLS FIRST, lon NULLS FIRST, mean_starts NULLS FIRST) AS points
FROM s GROUP BY daypart
