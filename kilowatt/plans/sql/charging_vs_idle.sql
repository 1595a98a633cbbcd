-- Mean charging and idle hours per time of day and the idle share.
WITH s AS ({sessions}), m AS (
    SELECT time_of_day, avg(charging_duration_hr) AS mean_charging_hr, avg(idle_time_hr) AS mean_idle_hr FROM s GROUP BY time_of_day
)
SELECT time_of_day,
    CASE time_of_day WHEN 'night' THEN 1 WHEN 'morning' THEN 2 WHEN 'afternoon' THEN 3 WHEN 'evening' THEN 4 ELSE 5 END AS day_order,
    mean_charging_hr, mean_idle_hr,
    CASE WHEN mean_charging_hr + mean_idle_hr = 0 THEN 0.0 ELSE mean_idle_hr / (mean_charging_hr + mean_idle_hr) * 100.0 END AS idle_pct
FROM m
