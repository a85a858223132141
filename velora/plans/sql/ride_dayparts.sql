WITH ru AS (SELECT DISTINCT * FROM rides)
SELECT ride_id, CASE WHEN starttime IS NULL THEN NULL WHEN hour(starttime) BETWEEN 6 AND 11 THEN 'morning' WHEN hour(starttime) BETWEEN 12 AND 17 THEN 'afternoon' WHEN hour(starttime) BETWEEN 18 AND 23 THEN 'evening' ELSE 'night' END AS start_daypart, CASE WHEN stoptime IS NULL THEN NULL WHEN hour(stoptime) BETWEEN 6 AND 11 THEN 'morning' WHEN hour(stoptime) BETWEEN 12 AND 17 THEN 'afternoon' WHEN hour(stoptime) BETWEEN 18 AND 23 THEN 'evening' ELSE 'night' END AS end_daypart FROM ru
