-- Per station and clock hour: connected and charging seconds, energy, and the most cars at the same moment.
WITH clean AS ({clean}), s AS (
    SELECT stationID, kWhDelivered AS kwh, CAST(epoch(connectionTime) AS BIGINT) AS a,
        CAST(epoch(doneChargingTime) AS BIGINT) AS d, CAST(epoch(disconnectTime) AS BIGINT) AS b, sessionID
    FROM clean WHERE stationID IS NOT NULL
), h AS (
    SELECT *, unnest(generate_series(a // 3600, (b - 1) // 3600)) AS slot FROM s
), c AS (
    SELECT stationID, slot, greatest(a, slot * 3600) AS f, least(b, slot * 3600 + 3600) AS t,
        greatest(least(d, slot * 3600 + 3600) - greatest(a, slot * 3600), 0) AS charging, kwh, a, d
    FROM h
), p AS (
    SELECT x.stationID, x.slot, max(x.n) AS peak_connected FROM (
        SELECT u.stationID, u.slot, u.f, count(*) AS n FROM (SELECT DISTINCT stationID, slot, f FROM c) u
        JOIN c v ON u.stationID = v.stationID AND u.slot = v.slot AND v.f <= u.f AND u.f < v.t GROUP BY ALL
    ) x GROUP BY ALL
)
SELECT c.stationID, TIMESTAMP '1970-01-01' + to_hours(CAST(c.slot AS INTEGER)) AS hour_slot,
    CAST(sum(t - f) AS BIGINT) AS connected_seconds, CAST(sum(charging) AS BIGINT) AS charging_seconds,
    sum(CASE WHEN d > a THEN kwh * charging / (d - a) WHEN c.slot = a // 3600 THEN kwh ELSE 0 END) AS kwh,
    any_value(peak_connected) AS peak_connected
FROM c JOIN p ON c.stationID = p.stationID AND c.slot = p.slot GROUP BY c.stationID, c.slot
