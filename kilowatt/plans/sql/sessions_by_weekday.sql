-- Sessions per weekday, named and classed.
WITH s AS ({sessions})
SELECT day_of_week,
    ['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday'][day_of_week + 1] AS day_name,
    CASE WHEN day_of_week >= 5 THEN 'weekend' ELSE 'weekday' END AS day_type, count(*) AS sessions
FROM s GROUP BY day_of_week
