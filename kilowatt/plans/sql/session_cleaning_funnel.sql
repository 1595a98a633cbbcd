-- Rows left after each cleaning rule, applied cumulatively.
WITH parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(modifiedAt, '[A-Za-z]{3}, \d{2} (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) \d{4} \d{2}:\d{2}:\d{2} GMT')
             THEN try_strptime(substr(modifiedAt, 6), '%d %b %Y %H:%M:%S GMT') END AS mod_ts
    FROM charge_sessions
), latest AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sessionID ORDER BY mod_ts DESC NULLS LAST, record_id DESC) AS rn FROM parsed) WHERE rn = 1
), timed AS (
    SELECT *,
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
), steps AS (
    SELECT
        coalesce(present, false) AS s2,
        coalesce(present, false) AND c IS NOT NULL AND d IS NOT NULL AS s3,
        coalesce(present, false) AND c IS NOT NULL AND d IS NOT NULL AND coalesce(s - ch >= 0, false) AS s4,
        coalesce(present, false) AND c IS NOT NULL AND d IS NOT NULL AND coalesce(s - ch >= 0, false) AND coalesce(ch >= 0, false) AS s5,
        coalesce(present, false) AND c IS NOT NULL AND d IS NOT NULL AND coalesce(s - ch >= 0, false) AND coalesce(ch >= 0, false) AND coalesce(s > 0, false) AS s6,
        coalesce(present, false) AND c IS NOT NULL AND d IS NOT NULL AND coalesce(s - ch >= 0, false) AND coalesce(ch >= 0, false) AND coalesce(s > 0, false) AND coalesce(s <= 24, false) AS s7,
        coalesce(present, false) AND c IS NOT NULL AND d IS NOT NULL AND coalesce(s - ch >= 0, false) AND coalesce(ch >= 0, false) AND coalesce(s > 0, false) AND coalesce(s <= 24, false) AND coalesce(kWhDelivered <= 100, false) AS s8
    FROM m
)
SELECT 0 AS step, 'raw' AS rule, (SELECT count(*) FROM charge_sessions) AS rows_left
UNION ALL SELECT 1, 'deduplicated', count(*) FROM steps
UNION ALL SELECT 2, 'required_present', count(*) FILTER (WHERE s2) FROM steps
UNION ALL SELECT 3, 'times_parsed', count(*) FILTER (WHERE s3) FROM steps
UNION ALL SELECT 4, 'idle_nonnegative', count(*) FILTER (WHERE s4) FROM steps
UNION ALL SELECT 5, 'charging_nonnegative', count(*) FILTER (WHERE s5) FROM steps
UNION ALL SELECT 6, 'session_positive', count(*) FILTER (WHERE s6) FROM steps
UNION ALL SELECT 7, 'session_max_24h', count(*) FILTER (WHERE s7) FROM steps
UNION ALL SELECT 8, 'kwh_max_100', count(*) FILTER (WHERE s8) FROM steps
