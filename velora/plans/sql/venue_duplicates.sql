WITH v AS (
    SELECT DISTINCT id, name, radians(latitude_wgs84) AS lat, radians(longitude_wgs84) AS lon,
        list_distinct(list_transform(regexp_extract_all(name, '[\p{L}\p{Nd}]+'), lambda w: lower(w))) AS words
    FROM venues WHERE latitude_wgs84 IS NOT NULL AND longitude_wgs84 IS NOT NULL),
p AS (
    SELECT a.id AS id_a, b.id AS id_b, a.name AS name_a, b.name AS name_b,
        least(1, sin((b.lat - a.lat) / 2) ^ 2 + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ^ 2) AS h
    FROM v a JOIN v b ON a.id < b.id AND len(a.words) > 0 AND len(b.words) > 0 AND (list_has_all(a.words, b.words) OR list_has_all(b.words, a.words)))
SELECT id_a, id_b, name_a, name_b, 2 * 6371.0 * atan2(sqrt(h), sqrt(1 - h)) AS distance_km FROM p WHERE 2 * 6371.0 * atan2(sqrt(h), sqrt(1 - h)) <= 0.1
