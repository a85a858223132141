WITH ru AS (SELECT DISTINCT * FROM rides)
SELECT CAST(starttime AS DATE) AS day, count(*) AS rides,
       count(*) FILTER (WHERE usertype = 'Subscriber') AS subscriber_rides,
       count(*) FILTER (WHERE usertype = 'Customer') AS customer_rides,
       count(*) FILTER (WHERE end_station_id IS NOT NULL AND start_station_id = end_station_id) AS round_trips
FROM ru GROUP BY ALL
