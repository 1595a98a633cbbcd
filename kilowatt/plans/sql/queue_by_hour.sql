-- Mean queue proxy per hour, flagged above the plain mean of the hourly means.
WITH panel AS ({panel}), h AS (
    SELECT hour, avg(queue_length_proxy) AS mean_queue FROM panel WHERE hour IS NOT NULL GROUP BY hour
)
SELECT hour, mean_queue, CAST(mean_queue > (SELECT avg(mean_queue) FROM h) AS INTEGER) AS above_mean FROM h
