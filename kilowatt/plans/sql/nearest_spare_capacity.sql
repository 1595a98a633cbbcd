-- The nearest underused district with free chargers for every congested district and tick, by full comparison.
WITH panel AS ({panel}), b AS (
    SELECT timestamp_idx, gridID, la, lon FROM panel WHERE is_congested = 1
), f AS (
    SELECT timestamp_idx, gridID, la, lon, "count" - occupancy AS free_chargers FROM panel
    WHERE is_underutilized = 1 AND occupancy IS NOT NULL AND "count" > 0 AND isfinite(la) AND isfinite(lon)
), d AS (
    SELECT b.timestamp_idx, b.gridID, f.gridID AS near_id, f.free_chargers, 2 * 6371 * asin(sqrt(pow(sin(radians(f.la - b.la) / 2), 2)
        + cos(radians(b.la)) * cos(radians(f.la)) * pow(sin(radians(f.lon - b.lon) / 2), 2))) AS km
    FROM b JOIN f ON b.timestamp_idx = f.timestamp_idx WHERE isfinite(b.la) AND isfinite(b.lon)
), r AS (
    SELECT *, row_number() OVER (PARTITION BY timestamp_idx, gridID ORDER BY km, near_id) AS r FROM d
)
SELECT b.timestamp_idx, b.gridID, r.near_id AS nearest_gridID, r.km AS distance_km, r.free_chargers
FROM b LEFT JOIN r ON b.timestamp_idx = r.timestamp_idx AND b.gridID = r.gridID AND r.r = 1
