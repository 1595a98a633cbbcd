-- Revenue per kWh under the chosen tariffs against the flat 15 per kWh.
WITH r AS ({revenue}), a AS (
    SELECT episode, sum(bandit_tariff_kwh * 9.0 * total_volume) AS dyn, 9.0 * sum(total_volume) AS kwh FROM r GROUP BY episode
)
SELECT episode, round(CASE WHEN kwh > 0 THEN dyn / kwh ELSE 0.0 END, 4) AS pricing_efficiency_score, 15.0 AS baseline_efficiency,
    round(CASE WHEN kwh > 0 THEN dyn / kwh ELSE 0.0 END - 15.0, 4) AS efficiency_improvement
FROM a
