-- Actual against flat-tariff revenue per hour, plus an overall row with hour NULL.
WITH panel AS ({panel}), sums AS (
    SELECT hour, coalesce(sum(actual_total_revenue), 0.0) AS actual_revenue, coalesce(sum(baseline_total_revenue), 0.0) AS baseline_revenue
    FROM panel WHERE hour IS NOT NULL GROUP BY hour
    UNION ALL
    SELECT NULL, coalesce(sum(actual_total_revenue), 0.0), coalesce(sum(baseline_total_revenue), 0.0) FROM panel
), gains AS (
    SELECT *, CASE WHEN baseline_revenue = 0 THEN 0.0 ELSE (actual_revenue - baseline_revenue) / baseline_revenue * 100.0 END AS gain_pct FROM sums
)
SELECT hour, actual_revenue, baseline_revenue, gain_pct, CASE WHEN gain_pct >= 0 THEN 'gain' ELSE 'loss' END AS direction FROM gains
