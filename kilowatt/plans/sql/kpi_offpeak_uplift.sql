-- Projected extra sessions in discount rows per episode.
WITH r AS ({revenue}), c AS (SELECT *, (bandit_tariff_kwh - 15.0) / 15.0 * 100.0 AS price_change_pct FROM r), a AS (
    SELECT episode, coalesce(sum(CASE WHEN pricing_action = 'discount' THEN total_volume END), 0.0) AS b,
        coalesce(sum(CASE WHEN pricing_action = 'discount' THEN total_volume * (1.0 + 0.3 * abs(price_change_pct) / 100.0) END), 0.0) AS a
    FROM c GROUP BY episode
)
SELECT episode, round(b, 1) AS offpeak_sessions_before, round(a, 1) AS offpeak_sessions_after,
    round(CASE WHEN b > 0 THEN (a - b) / b * 100.0 ELSE 0.0 END, 3) AS offpeak_uplift_pct
FROM a
