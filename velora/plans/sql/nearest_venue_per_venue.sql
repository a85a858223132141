WITH v AS (SELECT DISTINCT ON (id) id AS place_id, name, latitude_wgs84 AS lat, longitude_wgs84 AS lon FROM venues ORDER BY id),
l AS (SELECT * FROM v WHERE lat IS NOT NULL AND lon IS NOT NULL),
p AS (SELECT a.place_id, b.place_id AS neighbor_id, 6371.0 * (2 * atan2(sqrt(CASE WHEN (pow(sin((radians(b.lat) - radians(a.lat)) / 2), 2) + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin((radians(b.lon) - radians(a.lon)) / 2), 2)) > 1 THEN 1.0 ELSE (pow(sin((radians(b.lat) - radians(a.lat)) / 2), 2) + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin((radians(b.lon) - radians(a.lon)) / 2), 2)) END), sqrt(1 - CASE WHEN (pow(sin((radians(b.lat) - radians(a.lat)) / 2), 2) + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin((radians(b.lon) - radians(a.lon)) / 2), 2)) > 1 THEN 1.0 ELSE (pow(sin((radians(b.lat) - radians(a.lat)) / 2), 2) + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin((radians(b.lon) - radians(a.lon)) / 2), 2)) END))) AS distance_km FROM l a JOIN l b ON a.place_id <> b.place_id),
r AS (SELECT *, row_number() OVER (PARTITION BY place_id ORDER BY distance_km, neighbor_id) AS rn FROM p)
SELECT place_id, neighbor_id, distance_km FROM r WHERE rn = 1
