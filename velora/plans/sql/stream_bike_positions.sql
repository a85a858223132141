SELECT bikeid, ride_id, end_station_id AS station_id, end_station_latitude::DOUBLE AS lat, end_station_longitude::DOUBLE AS lon, stoptime AS since
FROM (SELECT DISTINCT * FROM rides)
QUALIFY row_number() OVER (PARTITION BY bikeid ORDER BY starttime DESC, ride_id DESC) = 1
