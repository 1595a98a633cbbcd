-- The 39-column district-by-tick panel.
WITH ticks AS (
    SELECT CAST(row_number() OVER (ORDER BY ts) AS INTEGER) AS timestamp_idx, ts AS "timestamp"
    FROM (SELECT make_timestamp(year, month, day, hour, minute, second) AS ts FROM tick_calendar)
), tagged AS (
    SELECT tick, grid, 'occupancy' AS metric, CASE WHEN isnan(value) THEN NULL ELSE value END AS value FROM grid_occupancy
    UNION ALL SELECT tick, grid, 'price', CASE WHEN isnan(value) THEN NULL ELSE value END FROM grid_price
    UNION ALL SELECT tick, grid, 'duration', CASE WHEN isnan(value) THEN NULL ELSE value END FROM grid_duration
    UNION ALL SELECT tick, grid, 'volume', CASE WHEN isnan(value) THEN NULL ELSE value END FROM grid_volume
), cells AS (
    SELECT tick, grid,
        max(CASE WHEN metric = 'occupancy' THEN value END) AS occupancy,
        bool_or(metric = 'occupancy') AS has_occupancy,
        max(CASE WHEN metric = 'price' THEN value END) AS price,
        max(CASE WHEN metric = 'duration' THEN value END) AS duration,
        max(CASE WHEN metric = 'volume' THEN value END) AS volume
    FROM tagged GROUP BY tick, grid
), aligned AS (
    SELECT c.tick AS timestamp_idx, t."timestamp", c.grid AS gridID, c.occupancy, c.price, c.duration, c.volume,
        g."count", g.fast_count, g.slow_count, g.area, g.lon, g.la, g.CBD, g.dynamic_pricing
    FROM cells c LEFT JOIN ticks t ON c.tick = t.timestamp_idx LEFT JOIN grid_info g ON c.grid = g.grid
    WHERE c.has_occupancy
), f1 AS (
    SELECT *,
        CAST(hour("timestamp") AS INTEGER) AS hour,
        CAST(minute("timestamp") AS INTEGER) AS minute,
        CAST(isodow("timestamp") - 1 AS INTEGER) AS day_of_week,
        CAST(day("timestamp") AS INTEGER) AS day_of_month,
        CAST(month("timestamp") AS INTEGER) AS month,
        CAST("timestamp" AS DATE) AS date,
        CAST(isodow("timestamp") - 1 >= 5 AS INTEGER) AS is_weekend,
        CASE WHEN hour("timestamp") BETWEEN 0 AND 5 THEN 'night' WHEN hour("timestamp") BETWEEN 6 AND 11 THEN 'morning'
             WHEN hour("timestamp") BETWEEN 12 AND 16 THEN 'afternoon' WHEN hour("timestamp") BETWEEN 17 AND 21 THEN 'evening'
             WHEN hour("timestamp") BETWEEN 22 AND 23 THEN 'late_night' END AS time_of_day,
        CAST(hour("timestamp") IN (18, 19, 20, 21) AS INTEGER) AS is_peak_hr,
        coalesce(CASE WHEN "count" = 0 THEN NULL ELSE least(greatest(occupancy / "count", 0.0), 1.0) END, 0.0) AS charger_util_rate,
        duration * 7.0 AS est_kwh_per_session,
        price * 15.0 AS actual_price,
        price * 15.0 AS energy_cost_per_kWh,
        coalesce(CASE WHEN "count" = 0 THEN NULL ELSE volume / "count" END, 0.0) AS demand_supply_ratio,
        coalesce(CASE WHEN area = 0 THEN NULL ELSE occupancy / area END, 0.0) AS occupancy_density,
        avg(volume) OVER (PARTITION BY grid_key ORDER BY "timestamp" ASC NULLS FIRST, timestamp_idx ROWS BETWEEN 35 PRECEDING AND CURRENT ROW) AS rolling_3h_volume
    FROM (SELECT *, gridID AS grid_key FROM aligned)
)
SELECT timestamp_idx, "timestamp", gridID, occupancy, price, duration, volume, "count", fast_count, slow_count,
    area, lon, la, CBD, dynamic_pricing, hour, minute, day_of_week, day_of_month, month, date, is_weekend,
    time_of_day, is_peak_hr, charger_util_rate, est_kwh_per_session, actual_price,
    est_kwh_per_session * actual_price AS revenue_per_session, energy_cost_per_kWh, demand_supply_ratio,
    greatest(demand_supply_ratio - 1.0, 0.0) AS queue_length_proxy, occupancy_density,
    CAST(charger_util_rate > 0.8 AS INTEGER) AS is_congested,
    CAST(charger_util_rate < 0.3 AS INTEGER) AS is_underutilized,
    CASE WHEN charger_util_rate < 0.3 THEN 'discount' WHEN charger_util_rate > 0.8 THEN 'surge' ELSE 'standard' END AS pricing_zone,
    rolling_3h_volume,
    est_kwh_per_session * actual_price * volume AS actual_total_revenue,
    est_kwh_per_session * 15.0 * volume AS baseline_total_revenue,
    est_kwh_per_session * actual_price * volume - est_kwh_per_session * 15.0 * volume AS actual_vs_baseline
FROM f1
