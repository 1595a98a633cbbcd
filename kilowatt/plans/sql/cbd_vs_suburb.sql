-- Hourly utilisation of CBD districts and of the rest.
WITH panel AS ({panel})
SELECT hour, avg(CASE WHEN CBD = 1 THEN charger_util_rate END) AS cbd_util,
       avg(CASE WHEN CBD = 0 THEN charger_util_rate END) AS suburb_util
FROM panel WHERE hour IS NOT NULL GROUP BY hour
