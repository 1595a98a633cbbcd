-- Per district seen in any metric table: cells per metric, missing and empty ticks, known or not.
WITH o AS (SELECT DISTINCT tick, grid, value FROM grid_occupancy),
    p AS (SELECT DISTINCT tick, grid FROM grid_price), d AS (SELECT DISTINCT tick, grid FROM grid_duration), v AS (SELECT DISTINCT tick, grid FROM grid_volume),
    grids AS (SELECT grid FROM o UNION SELECT grid FROM p UNION SELECT grid FROM d UNION SELECT grid FROM v)
SELECT g.grid AS gridID,
    (SELECT count(*) FROM o WHERE o.grid = g.grid) AS occupancy_cells,
    (SELECT count(*) FROM p WHERE p.grid = g.grid) AS price_cells,
    (SELECT count(*) FROM d WHERE d.grid = g.grid) AS duration_cells,
    (SELECT count(*) FROM v WHERE v.grid = g.grid) AS volume_cells,
    (SELECT count(*) FROM tick_calendar) - (SELECT count(*) FROM o WHERE o.grid = g.grid) AS missing_occupancy_ticks,
    (SELECT count(*) FROM o WHERE o.grid = g.grid AND (o.value IS NULL OR isnan(o.value))) AS empty_occupancy,
    CAST(EXISTS (SELECT 1 FROM grid_info i WHERE i.grid = g.grid) AS INTEGER) AS in_grid_info
FROM grids g
