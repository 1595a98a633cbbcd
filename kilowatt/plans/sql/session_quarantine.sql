-- Latest versions that cleaning rejects, with the first rule each failed.
WITH parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(modifiedAt, '[A-Za-z]{3}, \d{2} (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) \d{4} \d{2}:\d{2}:\d{2} GMT')
             THEN try_strptime(substr(modifiedAt, 6), '%d %b %Y %H:%M:%S GMT') END AS mod_ts
    FROM charge_sessions
), latest AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sessionID ORDER BY mod_ts DESC NULLS LAST, record_id DESC) AS rn FROM parsed) WHERE rn = 1
), timed AS (
    SELECT sessionID, record_id, connectionTime AS raw_connectionTime, kWhDelivered,
        connectionTime IS NOT NULL AND disconnectTime IS NOT NULL AND kWhDelivered IS NOT NULL AS present,
        CASE WHEN regexp_full_match(connectionTime, '[A-Za-z]{3}, \d{2} (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) \d{4} \d{2}:\d{2}:\d{2} GMT')
             THEN try_strptime(substr(connectionTime, 6), '%d %b %Y %H:%M:%S GMT') END AS c,
        CASE WHEN regexp_full_match(disconnectTime, '[A-Za-z]{3}, \d{2} (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) \d{4} \d{2}:\d{2}:\d{2} GMT')
             THEN try_strptime(substr(disconnectTime, 6), '%d %b %Y %H:%M:%S GMT') END AS d,
        CASE WHEN regexp_full_match(doneChargingTime, '[A-Za-z]{3}, \d{2} (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) \d{4} \d{2}:\d{2}:\d{2} GMT')
             THEN try_strptime(substr(doneChargingTime, 6), '%d %b %Y %H:%M:%S GMT') END AS x
    FROM latest
), m AS (
    SELECT *, date_diff('second', c, d) / 3600.0 AS s, date_diff('second', c, x) / 3600.0 AS ch FROM timed
), r AS (
    SELECT sessionID, record_id, raw_connectionTime,
        CASE WHEN NOT coalesce(present, false) THEN 'required_present'
             WHEN c IS NULL OR d IS NULL THEN 'times_parsed'
             WHEN NOT coalesce(s - ch >= 0, false) THEN 'idle_nonnegative'
             WHEN NOT coalesce(ch >= 0, false) THEN 'charging_nonnegative'
             WHEN NOT coalesce(s > 0, false) THEN 'session_positive'
             WHEN NOT coalesce(s <= 24, false) THEN 'session_max_24h'
             WHEN NOT coalesce(kWhDelivered <= 100, false) THEN 'kwh_max_100' END AS reason
    FROM m
)
SELECT sessionID, record_id, reason, raw_connectionTime FROM r WHERE reason IS NOT NULL
