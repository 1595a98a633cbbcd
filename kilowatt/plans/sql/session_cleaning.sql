-- Cleaned sessions: latest version per sessionID, GMT times parsed, durations
-- in hours, invalid sessions dropped.
WITH parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(modifiedAt, '[A-Za-z]{3}, \d{2} (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) \d{4} \d{2}:\d{2}:\d{2} GMT')
             THEN try_strptime(substr(modifiedAt, 6), '%d %b %Y %H:%M:%S GMT') END AS mod_ts
    FROM charge_sessions
), latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY sessionID ORDER BY mod_ts DESC NULLS LAST, record_id DESC) AS rn
        FROM parsed
    ) WHERE rn = 1
), timed AS (
    SELECT sessionID, stationID, siteID, spaceID,
        CASE WHEN regexp_full_match(connectionTime, '[A-Za-z]{3}, \d{2} (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) \d{4} \d{2}:\d{2}:\d{2} GMT')
             THEN try_strptime(substr(connectionTime, 6), '%d %b %Y %H:%M:%S GMT') END AS connectionTime,
        CASE WHEN regexp_full_match(disconnectTime, '[A-Za-z]{3}, \d{2} (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) \d{4} \d{2}:\d{2}:\d{2} GMT')
             THEN try_strptime(substr(disconnectTime, 6), '%d %b %Y %H:%M:%S GMT') END AS disconnectTime,
        CASE WHEN regexp_full_match(doneChargingTime, '[A-Za-z]{3}, \d{2} (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) \d{4} \d{2}:\d{2}:\d{2} GMT')
             THEN try_strptime(substr(doneChargingTime, 6), '%d %b %Y %H:%M:%S GMT') END AS doneChargingTime,
        kWhDelivered, userID, WhPerMile, kWhRequested, milesRequested, minutesAvailable, requestedDeparture,
        connectionTime IS NOT NULL AND disconnectTime IS NOT NULL AND kWhDelivered IS NOT NULL AS present
    FROM latest
), measured AS (
    SELECT *,
        date_diff('second', connectionTime, disconnectTime) / 3600.0 AS session_duration_hr,
        date_diff('second', connectionTime, doneChargingTime) / 3600.0 AS charging_duration_hr
    FROM timed
)
SELECT sessionID, stationID, siteID, spaceID, connectionTime, disconnectTime, doneChargingTime,
    kWhDelivered, userID, WhPerMile, kWhRequested, milesRequested, minutesAvailable, requestedDeparture,
    session_duration_hr, charging_duration_hr, session_duration_hr - charging_duration_hr AS idle_time_hr
FROM measured
WHERE present AND connectionTime IS NOT NULL AND disconnectTime IS NOT NULL
  AND session_duration_hr - charging_duration_hr >= 0 AND charging_duration_hr >= 0
  AND session_duration_hr > 0 AND session_duration_hr <= 24 AND kWhDelivered <= 100
