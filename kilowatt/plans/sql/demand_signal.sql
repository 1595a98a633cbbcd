-- Per episode, district and hour: prediction summary, flags, volume, district facts and zone.
WITH panel AS ({panel}), e AS ({episodes}), u AS ({standin}), j AS (
    SELECT u.predicted_util, u.congestion_prob, u.discount_prob, e.episode, p.gridID, p.hour, p.volume, p.CBD, p.dynamic_pricing, p."count"
    FROM u JOIN e ON u.timestamp_idx = e.timestamp_idx AND u.gridID = e.gridID
    JOIN panel p ON u.timestamp_idx = p.timestamp_idx AND u.gridID = p.gridID
), g AS (
    SELECT episode, gridID, hour, avg(predicted_util) AS mean_predicted_util, max(predicted_util) AS max_predicted_util,
        avg(congestion_prob) AS congestion_prob, avg(discount_prob) AS discount_prob, coalesce(sum(volume), 0.0) AS total_volume,
        max(CBD) AS is_CBD, max(dynamic_pricing) AS has_dynamic_pricing, max("count") AS total_chargers
    FROM j GROUP BY episode, gridID, hour
)
SELECT *, CASE WHEN discount_prob > 0.6 THEN 'discount' WHEN congestion_prob > 0.3 THEN 'surge' ELSE 'standard' END AS pricing_recommendation
FROM g
