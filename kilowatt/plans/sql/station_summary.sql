-- Per station totals ranked by sessions, ties by stationID.
WITH s AS ({sessions}), a AS (
    SELECT stationID, count(*) AS sessions, sum(kWhDelivered) AS total_kwh, sum(revenue_per_session) AS total_revenue,
        avg(charger_util_rate) AS mean_util, count(*) FILTER (WHERE isCongested = 1) AS congested_sessions,
        sum(idle_opportunity_cost) AS total_idle_cost, count(DISTINCT date) AS active_days
    FROM s WHERE stationID IS NOT NULL GROUP BY stationID
)
SELECT stationID, total_kwh, total_revenue, mean_util, congested_sessions, total_idle_cost, active_days, sessions,
    CAST(row_number() OVER (ORDER BY sessions DESC, stationID) AS INTEGER) AS rank
FROM a
