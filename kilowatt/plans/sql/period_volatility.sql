-- Box statistics of utilisation in three fixed periods of the day.
WITH panel AS ({panel}), v AS (
    SELECT CASE WHEN hour BETWEEN 0 AND 6 THEN 'peak' WHEN hour BETWEEN 7 AND 9 OR hour BETWEEN 19 AND 23 THEN 'shoulder'
                WHEN hour BETWEEN 10 AND 18 THEN 'off_peak' END AS period, charger_util_rate AS v
    FROM panel
), b AS (
    SELECT period, count(*) AS cells, avg(v) AS mean, stddev_samp(v) AS stddev,
        quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
    FROM v WHERE period IS NOT NULL AND v IS NOT NULL GROUP BY period
), w AS (
    SELECT b.*, q3 - q1 AS iqr,
        (SELECT min(v.v) FROM v WHERE v.period = b.period AND v.v >= b.q1 - 1.5 * (b.q3 - b.q1)) AS lower_whisker,
        (SELECT max(v.v) FROM v WHERE v.period = b.period AND v.v <= b.q3 + 1.5 * (b.q3 - b.q1)) AS upper_whisker
    FROM b
)
SELECT period, cells, mean, stddev, q1, median, q3, iqr, lower_whisker, upper_whisker,
    (SELECT count(*) FROM v WHERE v.period = w.period AND (v.v < w.lower_whisker OR v.v > w.upper_whisker)) AS outliers
FROM w
