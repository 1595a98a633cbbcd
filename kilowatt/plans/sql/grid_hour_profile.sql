-- Per district and hour: utilisation, congestion, queue, volume and revenues.
WITH panel AS ({panel})
SELECT gridID, hour, count(*) AS cells, avg(charger_util_rate) AS mean_util, avg(is_congested) AS congested_share,
       avg(queue_length_proxy) AS mean_queue, coalesce(sum(volume), 0.0) AS total_volume,
       coalesce(sum(actual_total_revenue), 0.0) AS actual_revenue, coalesce(sum(baseline_total_revenue), 0.0) AS baseline_revenue
FROM panel WHERE hour IS NOT NULL GROUP BY gridID, hour
