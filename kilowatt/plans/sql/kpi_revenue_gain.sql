-- Dynamic against flat-tariff revenue per episode.
WITH r AS ({revenue}), a AS (
    SELECT episode, sum(bandit_tariff_kwh * 9.0 * total_volume) AS dyn, 134.14 * sum(total_volume) AS base FROM r GROUP BY episode
)
SELECT episode, round(CASE WHEN base > 0 THEN (dyn - base) / base * 100.0 ELSE 0.0 END, 3) AS revenue_gain_pct,
    round(dyn, 2) AS total_dynamic_revenue, round(base, 2) AS total_baseline_revenue
FROM a
