-- Energy per station and clock hour, as charged and as planned outside 13:00 to 18:00, earliest seconds first.
WITH clean AS ({clean}), s AS (
    SELECT sessionID, stationID, kWhDelivered AS kwh, CAST(epoch(connectionTime) AS BIGINT) AS a,
        CAST(epoch(doneChargingTime) AS BIGINT) - CAST(epoch(connectionTime) AS BIGINT) AS need, CAST(epoch(disconnectTime) AS BIGINT) AS b
    FROM clean WHERE stationID IS NOT NULL
), h AS (
    SELECT *, unnest(generate_series(a // 3600, (b - 1) // 3600)) AS slot FROM s
), c AS (
    SELECT *, slot % 24 BETWEEN 13 AND 17 AS peak, least(b, slot * 3600 + 3600) - greatest(a, slot * 3600) AS present,
        greatest(least(a + need, slot * 3600 + 3600) - greatest(a, slot * 3600), 0) AS charged
    FROM h
), o AS (
    SELECT *, coalesce(sum(present) OVER (PARTITION BY sessionID ORDER BY peak, slot ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS used FROM c
), p AS (
    SELECT *, greatest(least(present, need - used), 0) AS planned FROM o
)
SELECT stationID, TIMESTAMP '1970-01-01' + to_hours(CAST(slot AS INTEGER)) AS hour_slot,
    sum(CASE WHEN need > 0 THEN kwh * charged / need WHEN slot = a // 3600 THEN kwh ELSE 0 END) AS actual_kwh,
    sum(CASE WHEN need > 0 THEN kwh * planned / need WHEN slot = a // 3600 THEN kwh ELSE 0 END) AS planned_kwh
FROM p WHERE charged > 0 OR planned > 0 OR (need = 0 AND slot = a // 3600) GROUP BY stationID, slot
