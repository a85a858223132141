WITH r AS (SELECT DISTINCT ride_id, start_station_id, end_station_id, starttime, stoptime FROM rides),
events AS (
    SELECT start_station_id AS station_id, starttime AS ts, 1 AS departed, 0 AS arrived FROM r
    UNION ALL SELECT end_station_id, stoptime, 0, 1 FROM r),
instants AS (
    SELECT station_id, ts, sum(departed) AS d, sum(arrived) AS a FROM events
    WHERE station_id IS NOT NULL AND ts IS NOT NULL GROUP BY ALL),
balances AS (SELECT *, sum(a - d) OVER (PARTITION BY station_id ORDER BY ts) AS balance FROM instants)
SELECT station_id, sum(d)::BIGINT AS departures, sum(a)::BIGINT AS arrivals, greatest(0, -min(balance))::BIGINT AS bikes_needed,
    (greatest(0, -min(balance)) + greatest(0, max(balance)))::BIGINT AS docks_needed
FROM balances GROUP BY station_id
