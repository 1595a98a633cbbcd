-- Sessions of the same station on the same connect date.
WITH s AS ({sessions})
SELECT sessionID, stationID, date, daily_sessions, occupancy_density FROM s
