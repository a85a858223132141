WITH ru AS (SELECT DISTINCT * FROM rides),
wr AS (SELECT * FROM ru WHERE dayofweek(starttime) + 1 = 4),
we AS (
  SELECT 'start' AS direction, start_station_id AS station_id, starttime AS ts FROM wr
  UNION ALL SELECT 'end', end_station_id, stoptime FROM wr),
wc AS (SELECT direction, station_id, CAST(ts AS DATE) AS day, CASE WHEN ts IS NULL THEN NULL WHEN hour(ts) BETWEEN 6 AND 11 THEN 'morning' WHEN hour(ts) BETWEEN 12 AND 17 THEN 'afternoon' WHEN hour(ts) BETWEEN 18 AND 23 THEN 'evening' ELSE 'night' END AS daypart FROM we
       WHERE station_id IS NOT NULL AND ts IS NOT NULL),
wm AS (SELECT direction, station_id, daypart, avg(n) AS m FROM (
         SELECT direction, station_id, daypart, day, count(*) AS n FROM wc GROUP BY ALL) x GROUP BY ALL),
wp AS (SELECT s.station_id, s.daypart, s.m AS mean_starts, e.m AS mean_ends
       FROM wm s JOIN wm e ON s.station_id = e.station_id AND s.daypart = e.daypart
       WHERE s.direction = 'start' AND e.direction = 'end')
SELECT station_id, daypart, mean_starts, mean_ends FROM wp
