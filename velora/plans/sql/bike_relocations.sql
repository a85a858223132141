WITH r AS (SELECT DISTINCT ride_id, bikeid, start_station_id, end_station_id, starttime, stoptime FROM rides),
o AS (SELECT *, lag(end_station_id) OVER w AS from_station_id, lag(stoptime) OVER w AS left_at
      FROM r WINDOW w AS (PARTITION BY bikeid ORDER BY starttime, ride_id))
SELECT ride_id, bikeid, from_station_id, start_station_id AS to_station_id, left_at, starttime AS found_at
FROM o WHERE from_station_id <> start_station_id
