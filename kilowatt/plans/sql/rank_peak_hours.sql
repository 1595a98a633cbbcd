-- Hours ranked by mean utilisation; top quarter peak, bottom quarter off-peak.
WITH panel AS ({panel}), h AS (SELECT hour, avg(charger_util_rate) AS mean_util FROM panel WHERE hour IS NOT NULL GROUP BY hour),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY mean_util DESC, hour) AS INTEGER) AS rank, count(*) OVER () AS n FROM h)
SELECT hour, mean_util, rank,
    CASE WHEN rank <= floor(n * 0.25) THEN 'peak' WHEN rank > n - floor(n * 0.25) THEN 'off_peak' ELSE 'shoulder' END AS period
FROM r
