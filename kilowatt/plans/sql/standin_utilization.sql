-- Trailing 12-row mean utilisation per district, on rows with complete features.
WITH panel AS ({panel}), p AS (
    SELECT *, avg(charger_util_rate) OVER (PARTITION BY gridID ORDER BY "timestamp" ASC NULLS FIRST, timestamp_idx
                                           ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS predicted_util
    FROM panel
)
SELECT timestamp_idx, gridID, predicted_util,
    CASE WHEN predicted_util > 0.8 THEN 1.0 ELSE 0.0 END AS congestion_prob,
    CASE WHEN predicted_util < 0.3 THEN 1.0 ELSE 0.0 END AS discount_prob
FROM p
WHERE CBD IS NOT NULL AND dynamic_pricing IS NOT NULL AND "count" IS NOT NULL AND fast_count IS NOT NULL AND rolling_3h_volume IS NOT NULL
