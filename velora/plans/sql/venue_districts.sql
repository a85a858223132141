WITH RECURSIVE p AS (
    SELECT DISTINCT id, latitude_wgs84 AS lat, longitude_wgs84 AS lon FROM venues WHERE latitude_wgs84 IS NOT NULL AND longitude_wgs84 IS NOT NULL),
near AS (
    SELECT * FROM (
        SELECT a.id AS a, b.id AS b, 2 * 6371.0 * asin(sqrt(least(1, pow(sin(radians(b.lat - a.lat) / 2), 2)
            + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) AS km
        FROM p AS a, p AS b WHERE abs(a.lat - b.lat) < 0.003)
    WHERE km <= 0.3),
core AS (SELECT a AS id FROM near GROUP BY a HAVING count(*) >= 3),
links AS (SELECT a, b FROM near WHERE a IN (FROM core) AND b IN (FROM core)),
reached AS (SELECT id, id AS other FROM core UNION SELECT r.id, l.b FROM reached AS r JOIN links AS l ON l.a = r.other),
district AS (SELECT id, min(other) AS district_id FROM reached GROUP BY id),
joined AS (SELECT a, arg_min(b, (km, b)) AS b FROM near WHERE a NOT IN (FROM core) AND b IN (FROM core) GROUP BY a)
SELECT p.id AS place_id, coalesce(d.district_id, e.district_id) AS district_id, d.id IS NOT NULL AS is_core
FROM p LEFT JOIN district AS d ON d.id = p.id LEFT JOIN joined AS j ON j.a = p.id LEFT JOIN district AS e ON e.id = j.b
