-- Processed sessions: cleaned sessions with features and per-station counts (37 columns).
WITH clean AS ({clean}), f AS (
    SELECT *,
        kWhDelivered * 15.0 AS revenue_per_session,
        date_trunc('hour', connectionTime) AS hour_slot,
        CAST(connectionTime AS DATE) AS date,
        CAST(hour(connectionTime) AS INTEGER) AS hour,
        CAST(isodow(connectionTime) - 1 AS INTEGER) AS day_of_week
    FROM clean
), counted AS (
    SELECT *,
        CASE WHEN stationID IS NOT NULL THEN count(*) OVER (PARTITION BY stationID, hour_slot) END AS queue_length_proxy,
        CASE WHEN stationID IS NOT NULL THEN count(*) OVER (PARTITION BY stationID, date) END AS daily_sessions
    FROM f
)
SELECT sessionID, stationID, siteID, spaceID, connectionTime, disconnectTime, doneChargingTime, kWhDelivered,
    CASE WHEN kWhDelivered = 0 THEN NULL ELSE revenue_per_session / kWhDelivered END AS revenue_per_kWh,
    session_duration_hr, charging_duration_hr, idle_time_hr,
    charging_duration_hr / session_duration_hr AS charger_util_rate,
    revenue_per_session, 15.0 AS energy_cost_per_kWh, hour_slot, queue_length_proxy,
    CAST(coalesce(queue_length_proxy > 1, false) AS INTEGER) AS isCongested,
    daily_sessions, daily_sessions / 24.0 AS occupancy_density,
    idle_time_hr * (CAST(9.0 AS DOUBLE) / CAST(5.92 AS DOUBLE)) * 15.0 AS idle_opportunity_cost,
    date, hour, day_of_week, CAST(month(connectionTime) AS INTEGER) AS month,
    CAST(day_of_week >= 5 AS INTEGER) AS is_weekend,
    CAST(hour BETWEEN 13 AND 17 AS INTEGER) AS is_peak_hour,
    CASE WHEN hour BETWEEN 0 AND 5 THEN 'night' WHEN hour BETWEEN 6 AND 11 THEN 'morning'
         WHEN hour BETWEEN 12 AND 16 THEN 'afternoon' WHEN hour BETWEEN 17 AND 21 THEN 'evening' ELSE 'late_night' END AS time_of_day,
    CAST(userID IS NOT NULL AS INTEGER) AS user_info_available, userID,
    CAST(kWhRequested IS NOT NULL AS INTEGER) AS user_inputs_available,
    WhPerMile, kWhRequested, milesRequested, minutesAvailable, requestedDeparture,
    coalesce(least(greatest(1.0 / session_duration_hr, 0.0), 5.0), 0.0) AS price_sensitivity
FROM counted
