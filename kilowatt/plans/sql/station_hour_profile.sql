-- Per station and connect hour: sessions, mean energy, mean idle hours, congestion share.
WITH s AS ({sessions})
SELECT stationID, hour, count(*) AS sessions, avg(kWhDelivered) AS mean_kwh, avg(idle_time_hr) AS mean_idle_hr,
    avg(isCongested) AS congested_share
FROM s WHERE stationID IS NOT NULL AND hour IS NOT NULL GROUP BY stationID, hour
