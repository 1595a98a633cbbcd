-- Regression of utilisation on price within district, hour and kind of day, per district and overall.
WITH panel AS ({panel}), i AS (
    SELECT gridID, hour, is_weekend, charger_util_rate AS u, price AS p FROM panel
    WHERE occupancy IS NOT NULL AND price IS NOT NULL AND "timestamp" IS NOT NULL AND "count" > 0
), g AS (
    SELECT gridID, hour, is_weekend, avg(u) AS mu, avg(p) AS mp, min(p) < max(p) AS used FROM i GROUP BY ALL
), j AS (
    SELECT i.gridID, i.hour, i.is_weekend, u, p, u - mu AS du, p - mp AS dp FROM i JOIN g USING (gridID, hour, is_weekend) WHERE used
), both_levels AS (
    SELECT gridID AS k, * FROM j UNION ALL SELECT NULL AS k, * FROM j
), a AS (
    SELECT k, count(*) AS n, count(DISTINCT (gridID, hour, is_weekend)) AS m, sum(du * dp) / sum(dp * dp) AS slope,
        sum(dp * dp) AS pp, CASE WHEN avg(u) <> 0 THEN avg(p) / avg(u) END AS scale FROM both_levels GROUP BY k
), e AS (
    SELECT b.k, sum(pow(du - slope * dp, 2)) AS rest FROM both_levels b JOIN a ON b.k IS NOT DISTINCT FROM a.k GROUP BY b.k
), ids AS (SELECT DISTINCT gridID AS k FROM i UNION ALL SELECT NULL)
SELECT ids.k AS gridID, coalesce(n, 0) AS rows_used, coalesce(m, 0) AS groups_used, slope * scale AS elasticity,
    CASE WHEN n - m - 1 > 0 THEN scale * sqrt(rest / (n - m - 1) / pp) END AS std_error
FROM ids LEFT JOIN a ON ids.k IS NOT DISTINCT FROM a.k LEFT JOIN e ON ids.k IS NOT DISTINCT FROM e.k
