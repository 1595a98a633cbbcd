-- Per user charging habits.
WITH s AS ({sessions})
SELECT userID, count(*) AS sessions, count(DISTINCT stationID) AS stations, sum(kWhDelivered) AS total_kwh,
    avg(session_duration_hr) AS mean_session_hr, avg(price_sensitivity) AS mean_sensitivity,
    min(connectionTime) AS first_connect, max(connectionTime) AS last_connect
FROM s WHERE userID IS NOT NULL GROUP BY userID
