WITH r AS (SELECT DISTINCT ride_id, start_station_id, starttime, end_station_id, stoptime FROM rides),
ends AS (
  SELECT start_station_id AS station_id, starttime AS ts, 1 AS departure FROM r
  UNION ALL SELECT end_station_id, stoptime, 0 FROM r)
SELECT station_id, hour(ts) AS hour, sum(departure) AS departures, sum(1 - departure) AS arrivals,
       count(DISTINCT CAST(ts AS DATE)) AS days_active, sum(1 - 2 * departure) / count(DISTINCT CAST(ts AS DATE)) AS mean_net
FROM ends WHERE station_id IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2
