-- Reward per decision from its revenue score and projected utilisation effect.
WITH r AS ({revenue}), c AS (
    SELECT *, least(greatest(predicted_util * (1.0 + -0.3 * ((bandit_tariff_kwh - 15.0) / 15.0 * 100.0) / 100.0), 0.0), 1.0) AS a,
        CASE WHEN bandit_revenue_gain_pct > 10 THEN 1.0 WHEN bandit_revenue_gain_pct > 0 THEN 0.5 WHEN bandit_revenue_gain_pct > -10 THEN 0.0
             WHEN bandit_revenue_gain_pct > -25 THEN -0.5 ELSE -1.0 END AS revenue_score
    FROM r
)
SELECT episode, gridID, hour, util_bin, CAST(bandit_tariff_kwh AS INTEGER) AS tariff, revenue_score,
    CASE WHEN predicted_util < 0.3 THEN 0.2 * revenue_score + 0.8 * least(greatest(10.0 * (a - predicted_util), -1.0), 1.0)
         WHEN predicted_util > 0.8 THEN 0.4 * revenue_score + 0.6 * least(greatest(10.0 * (predicted_util - a), -1.0), 1.0)
         ELSE revenue_score END AS reward
FROM c
