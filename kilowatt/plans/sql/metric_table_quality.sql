-- Per telemetry table: rows, distinct cells, repeats, empty values, unknown districts, ticks outside the calendar.
WITH t AS (
    SELECT 'occupancy' AS metric, tick, grid, value FROM grid_occupancy UNION ALL SELECT 'price', tick, grid, value FROM grid_price
    UNION ALL SELECT 'duration', tick, grid, value FROM grid_duration UNION ALL SELECT 'volume', tick, grid, value FROM grid_volume
), cells AS (
    SELECT metric, tick, grid, count(*) AS copies, bool_or(value IS NULL) AS is_null, bool_or(coalesce(isnan(value), false)) AS is_nan
    FROM t GROUP BY metric, tick, grid
), n AS (SELECT count(*) AS n FROM tick_calendar)
SELECT metric, sum(copies) AS rows, count(*) AS distinct_cells, sum(copies) - count(*) AS repeated_rows,
    count(*) FILTER (WHERE is_null) AS null_values, count(*) FILTER (WHERE is_nan) AS nan_values,
    (SELECT count(DISTINCT c2.grid) FROM cells c2 WHERE c2.metric = cells.metric AND c2.grid NOT IN (SELECT grid FROM grid_info)) AS unknown_grids,
    (SELECT count(DISTINCT c3.tick) FROM cells c3 WHERE c3.metric = cells.metric AND (c3.tick < 1 OR c3.tick > (SELECT n FROM n))) AS ticks_outside_calendar
FROM cells GROUP BY metric
