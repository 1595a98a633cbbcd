-- Projected utilisation after each decision's tariff at elasticity -0.3.
WITH r AS ({revenue}), c AS (SELECT *, (bandit_tariff_kwh - 15.0) / 15.0 * 100.0 AS price_change_pct FROM r)
SELECT episode, gridID, hour, predicted_util, price_change_pct,
    least(greatest(predicted_util * (1.0 + -0.3 * price_change_pct / 100.0), 0.0), 1.0) AS simulated_util_after
FROM c
