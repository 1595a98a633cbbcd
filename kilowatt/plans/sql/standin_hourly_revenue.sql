-- Mean actual revenue per session by connect hour.
WITH s AS ({sessions})
SELECT hour, avg(revenue_per_session) AS predicted_revenue, count(*) AS sessions FROM s GROUP BY hour
