SELECT DISTINCT * FROM rides WHERE stoptime IS NOT NULL AND stoptime >= starttime
