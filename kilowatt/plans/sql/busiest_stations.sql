-- The 20 stations with the most cleaned sessions.
WITH s AS ({sessions}), a AS (SELECT stationID, count(*) AS sessions FROM s WHERE stationID IS NOT NULL GROUP BY stationID),
r AS (SELECT stationID, sessions, CAST(row_number() OVER (ORDER BY sessions DESC, stationID) AS INTEGER) AS rank FROM a)
SELECT stationID, sessions, rank FROM r WHERE rank <= 20
