-- Mean utilisation and cells per hour of the panel.
WITH panel AS ({panel})
SELECT hour, avg(charger_util_rate) AS mean_util, count(*) AS cells FROM panel WHERE hour IS NOT NULL GROUP BY hour
