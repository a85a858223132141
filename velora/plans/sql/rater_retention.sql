WITH active AS (
    SELECT DISTINCT user_id, date_trunc('month', make_timestamp("timestamp" * 1000000))::DATE AS month FROM film_ratings WHERE rating IS NOT NULL),
first AS (SELECT user_id, min(month) AS cohort FROM active GROUP BY user_id),
sizes AS (SELECT cohort, count(*) AS cohort_users FROM first GROUP BY cohort)
SELECT cohort, datediff('month', cohort, month)::INTEGER AS months_since, cohort_users, count(*) AS active_users,
    count(*) / cohort_users::DOUBLE AS retention
FROM active JOIN first USING (user_id) JOIN sizes USING (cohort) GROUP BY cohort, month, cohort_users
