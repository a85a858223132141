WITH v AS (SELECT DISTINCT ON (id) id AS place_id, name, latitude_wgs84 AS lat, longitude_wgs84 AS lon FROM venues ORDER BY id),
d AS (SELECT place_id, name, 6371.0 * (2 * atan2(sqrt(CASE WHEN (pow(sin((radians(55.751244) - radians(lat)) / 2), 2) + cos(radians(lat)) * cos(radians(55.751244)) * pow(sin((radians(37.618423) - radians(lon)) / 2), 2)) > 1 THEN 1.0 ELSE (pow(sin((radians(55.751244) - radians(lat)) / 2), 2) + cos(radians(lat)) * cos(radians(55.751244)) * pow(sin((radians(37.618423) - radians(lon)) / 2), 2)) END), sqrt(1 - CASE WHEN (pow(sin((radians(55.751244) - radians(lat)) / 2), 2) + cos(radians(lat)) * cos(radians(55.751244)) * pow(sin((radians(37.618423) - radians(lon)) / 2), 2)) > 1 THEN 1.0 ELSE (pow(sin((radians(55.751244) - radians(lat)) / 2), 2) + cos(radians(lat)) * cos(radians(55.751244)) * pow(sin((radians(37.618423) - radians(lon)) / 2), 2)) END))) AS distance_km FROM v WHERE lat IS NOT NULL AND lon IS NOT NULL),
r AS (SELECT *, row_number() OVER (ORDER BY distance_km, place_id) AS rank FROM d)
SELECT CAST(rank AS INTEGER) AS rank, place_id, name, distance_km FROM r WHERE rank <= 10
