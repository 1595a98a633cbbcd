-- Mean price sensitivity per time of day.
WITH s AS ({sessions})
SELECT time_of_day,
    CASE time_of_day WHEN 'night' THEN 1 WHEN 'morning' THEN 2 WHEN 'afternoon' THEN 3 WHEN 'evening' THEN 4 ELSE 5 END AS day_order,
    avg(price_sensitivity) AS mean_sensitivity, count(*) AS sessions
FROM s GROUP BY time_of_day
