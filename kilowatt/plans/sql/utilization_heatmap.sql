-- Mean utilisation by hour (rows) and weekday (columns, Monday first).
WITH panel AS ({panel})
SELECT hour,
       avg(CASE WHEN day_of_week = 0 THEN charger_util_rate END) AS Mon, avg(CASE WHEN day_of_week = 1 THEN charger_util_rate END) AS Tue,
       avg(CASE WHEN day_of_week = 2 THEN charger_util_rate END) AS Wed, avg(CASE WHEN day_of_week = 3 THEN charger_util_rate END) AS Thu,
       avg(CASE WHEN day_of_week = 4 THEN charger_util_rate END) AS Fri, avg(CASE WHEN day_of_week = 5 THEN charger_util_rate END) AS Sat,
       avg(CASE WHEN day_of_week = 6 THEN charger_util_rate END) AS Sun
FROM panel WHERE hour IS NOT NULL GROUP BY hour
