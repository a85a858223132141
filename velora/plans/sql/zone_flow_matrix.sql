WITH ru AS (SELECT DISTINCT * FROM rides),
od AS (SELECT CAST(start_station_latitude AS DOUBLE) AS slat, CAST(start_station_longitude AS DOUBLE) AS slon,
              CAST(end_station_latitude AS DOUBLE) AS elat, CAST(end_station_longitude AS DOUBLE) AS elon, count(*) AS trips
       FROM ru WHERE start_station_latitude IS NOT NULL AND start_station_longitude IS NOT NULL
                 AND end_station_latitude IS NOT NULL AND end_station_longitude IS NOT NULL GROUP BY ALL),
pts AS (SELECT slon AS px, slat AS py FROM od UNION SELECT elon, elat FROM od),
zf AS (
  SELECT feature_no, zone, geometry,
         CASE WHEN json_extract_string(geometry, '$.type') = 'Polygon'
              THEN [json_transform(json_extract(geometry, '$.coordinates'), '[[["DOUBLE"]]]')]
              ELSE json_transform(json_extract(geometry, '$.coordinates'), '[[[["DOUBLE"]]]]') END AS polys
  FROM zone_features),
zparts AS (SELECT feature_no, pi, polys[pi] AS part FROM zf, range(1, len(polys) + 1) t(pi)),
zrings AS (SELECT feature_no, pi, part[ri] AS ring FROM zparts, range(1, len(part) + 1) t(ri)),
zedges AS (
  SELECT feature_no, pi, ring[i][1] AS x1, ring[i][2] AS y1, ring[i + 1][1] AS x2, ring[i + 1][2] AS y2
  FROM zrings, range(1, len(ring)) t(i)),
ptest AS (
  SELECT p.px, p.py, e.feature_no, e.pi,
         sum(CASE WHEN ((e.y1 > p.py) <> (e.y2 > p.py))
                   AND (((e.x2 - e.x1) * (p.py - e.y1) - (p.px - e.x1) * (e.y2 - e.y1)) * (e.y2 - e.y1) > 0)
                  THEN 1 ELSE 0 END) AS crossings,
         bool_or(((e.x2 - e.x1) * (p.py - e.y1) - (p.px - e.x1) * (e.y2 - e.y1)) = 0
                 AND p.px BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2)
                 AND p.py BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2)) AS on_edge
  FROM pts p CROSS JOIN zedges e
  GROUP BY p.px, p.py, e.feature_no, e.pi),
hit0 AS (SELECT px, py, min(feature_no) AS zone_id FROM ptest WHERE NOT on_edge AND crossings % 2 = 1 GROUP BY px, py),
hits AS (SELECT h.px, h.py, h.zone_id, z.zone AS zone_name FROM hit0 h JOIN zf z ON z.feature_no = h.zone_id)
SELECT o.zone_name AS origin_zone, d.zone_name AS destination_zone, CAST(sum(od.trips) AS BIGINT) AS trips
FROM od LEFT JOIN hits o ON od.slon = o.px AND od.slat = o.py LEFT JOIN hits d ON od.elon = d.px AND od.elat = d.py
GROUP BY ALL
