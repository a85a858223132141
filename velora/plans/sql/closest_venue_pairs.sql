WITH v AS (SELECT DISTINCT ON (id) id AS place_id, name, latitude_wgs84 AS lat, longitude_wgs84 AS lon FROM venues ORDER BY id),
p AS (
  SELECT a.place_id AS id_a, b.place_id AS id_b, a.name AS name_a, b.name AS name_b, 6371.0 * (2 * atan2(sqrt(CASE WHEN (pow(sin((radians(b.lat) - radians(a.lat)) / 2), 2) + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin((radians(b.lon) - radians(a.lon)) / 2), 2)) > 1 THEN 1.0 ELSE (pow(sin((radians(b.lat) - radians(a.lat)) / 2), 2) + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin((radians(b.lon) - radians(a.lon)) / 2), 2)) END), sqrt(1 - CASE WHEN (pow(sin((radians(b.lat) - radians(a.lat)) / 2), 2) + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin((radians(b.lon) - radians(a.lon)) / 2), 2)) > 1 THEN 1.0 ELSE (pow(sin((radians(b.lat) - radians(a.lat)) / 2), 2) + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin((radians(b.lon) - radians(a.lon)) / 2), 2)) END))) AS distance_km
  FROM v a JOIN v b ON a.place_id < b.place_id),
r AS (SELECT *, row_number() OVER (ORDER BY distance_km, id_a, id_b) AS rank FROM p WHERE distance_km IS NOT NULL)
SELECT CAST(rank AS INTEGER) AS rank, id_a, id_b, name_a, name_b, distance_km FROM r WHERE rank <= 10
