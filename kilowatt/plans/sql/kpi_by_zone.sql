-- Per episode and pricing action (all three present): count, utilisation, tariff and gain.
-- Means of values with few decimals are rounded exactly from integer sums.
WITH r AS ({revenue}), c AS (
    SELECT *, least(greatest(predicted_util * (1.0 + -0.3 * ((bandit_tariff_kwh - 15.0) / 15.0 * 100.0) / 100.0), 0.0), 1.0) AS after FROM r
), frame AS (
    SELECT DISTINCT episode, z.zone FROM c, (VALUES ('surge'), ('discount'), ('standard')) z(zone)
), a0 AS (
    SELECT episode, pricing_action AS zone, count(*) AS n, round(avg(after), 4) AS ua,
        sum(CAST(round(predicted_util * 10000) AS BIGINT)) AS su, sum(CAST(round(bandit_tariff_kwh * 100) AS BIGINT)) AS st,
        sum(CAST(round(bandit_revenue_gain_pct * 1000) AS BIGINT)) AS sg
    FROM c GROUP BY episode, pricing_action
), a AS (
    SELECT episode, zone, n, ua, sign(su) * ((2 * abs(su) + n) // (2 * n)) / 10000.0 AS ub,
        sign(st) * ((2 * abs(st) + n) // (2 * n)) / 100.0 AS mt, sign(sg) * ((2 * abs(sg) + n) // (2 * n)) / 1000.0 AS g
    FROM a0
)
SELECT f.episode, f.zone, coalesce(a.n, 0) AS zones_count, a.ub AS util_before, a.ua AS util_after, round(a.ua - a.ub, 4) AS util_change,
    a.mt AS mean_tariff, a.g AS revenue_gain_pct
FROM frame f LEFT JOIN a ON f.episode = a.episode AND f.zone = a.zone
