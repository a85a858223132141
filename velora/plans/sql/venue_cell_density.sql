WITH v AS (SELECT DISTINCT id, latitude_wgs84 AS lat, longitude_wgs84 AS lon, seats_count FROM venues)
SELECT floor(lat * 128) / 128 AS min_lat, floor(lon * 128) / 128 AS min_lon, count(*) AS venues, avg(seats_count) AS mean_seats
FROM v WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY ALL
