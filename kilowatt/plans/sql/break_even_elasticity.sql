-- The elasticity at which the bandit tariffs earn as much as the flat tariff, per district and overall.
WITH rev AS ({revenue}), g AS (
    SELECT gridID, sum(base_total_revenue) AS base_revenue, sum(bandit_tariff_kwh * 9 * total_volume) AS fixed_demand_revenue,
        sum(bandit_tariff_kwh * 9 * total_volume * (bandit_tariff_kwh - 15) / 15) AS slope,
        sum(bandit_tariff_kwh * total_volume * (bandit_tariff_kwh - 15)) AS answer
    FROM rev GROUP BY ROLLUP (gridID)
), r AS (SELECT *, fixed_demand_revenue - 0.3 * slope AS responsive_revenue FROM g)
SELECT gridID, base_revenue, fixed_demand_revenue, responsive_revenue,
    CASE WHEN base_revenue = 0 THEN 0 ELSE (fixed_demand_revenue - base_revenue) / base_revenue * 100 END AS fixed_demand_gain_pct,
    CASE WHEN base_revenue = 0 THEN 0 ELSE (responsive_revenue - base_revenue) / base_revenue * 100 END AS responsive_gain_pct,
    CASE WHEN answer <> 0 THEN (base_revenue - fixed_demand_revenue) / slope END AS break_even
FROM r
