WITH ru AS (SELECT DISTINCT * FROM rides)
SELECT start_station_id AS station_id, CAST(hour(starttime) AS INTEGER) AS hour, count(*) AS departures,
       count(DISTINCT CAST(starttime AS DATE)) AS days_active,
       count(*) / count(DISTINCT CAST(starttime AS DATE)) AS mean_per_active_day
FROM ru WHERE start_station_id IS NOT NULL GROUP BY ALL
