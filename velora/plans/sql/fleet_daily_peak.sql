WITH r AS (SELECT DISTINCT ride_id, starttime, stoptime FROM rides WHERE stoptime > starttime),
d AS (
    SELECT *, unnest(range(date_trunc('day', starttime), stoptime, INTERVAL 1 DAY)) AS midnight FROM r),
parts AS (SELECT midnight, greatest(starttime, midnight) AS a, least(stoptime, midnight + INTERVAL 1 DAY) AS b FROM d),
starts AS (SELECT DISTINCT midnight, a AS ts FROM parts),
counts AS (
    SELECT s.midnight, s.ts, count(*) AS n FROM starts s JOIN parts p ON p.midnight = s.midnight AND p.a <= s.ts AND p.b > s.ts GROUP BY ALL),
hours AS (SELECT midnight, sum(epoch_us(b) - epoch_us(a)) / 3.6e9 AS bike_hours FROM parts GROUP BY midnight)
SELECT midnight::DATE AS day, max(n) AS peak_in_use, arg_min(ts, (-n, ts)) AS peak_at, any_value(bike_hours) AS bike_hours
FROM counts JOIN hours USING (midnight) GROUP BY midnight
