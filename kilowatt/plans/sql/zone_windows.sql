-- Congested and underutilised shares per hour and weekday.
WITH panel AS ({panel})
SELECT hour, day_of_week, count(*) AS cells, avg(is_congested) AS congested_share, avg(is_underutilized) AS underutilized_share
FROM panel WHERE hour IS NOT NULL GROUP BY hour, day_of_week
