-- The aligned cells: the panel's first fifteen columns.
WITH panel AS ({panel})
SELECT timestamp_idx, "timestamp", gridID, occupancy, price, duration, volume, "count", fast_count, slow_count, area, lon, la, CBD, dynamic_pricing
FROM panel
