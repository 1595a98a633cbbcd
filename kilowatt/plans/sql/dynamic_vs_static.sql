-- Hourly utilisation and revenue per session, dynamic against static pricing.
WITH panel AS ({panel})
SELECT hour,
       avg(CASE WHEN dynamic_pricing = 1 THEN charger_util_rate END) AS dynamic_util,
       avg(CASE WHEN dynamic_pricing = 0 THEN charger_util_rate END) AS static_util,
       avg(CASE WHEN dynamic_pricing = 1 THEN revenue_per_session END) AS dynamic_revenue,
       avg(CASE WHEN dynamic_pricing = 0 THEN revenue_per_session END) AS static_revenue
FROM panel WHERE hour IS NOT NULL GROUP BY hour
