-- Row counts per value of the panel zone and flags and of the session congestion flag.
WITH panel AS ({panel}), s AS ({sessions})
SELECT 'panel' AS dataset, 'pricing_zone' AS flag, pricing_zone AS value, count(*) AS rows FROM panel GROUP BY 3
UNION ALL SELECT 'panel', 'is_congested', CAST(is_congested AS VARCHAR), count(*) FROM panel GROUP BY 3
UNION ALL SELECT 'panel', 'is_underutilized', CAST(is_underutilized AS VARCHAR), count(*) FROM panel GROUP BY 3
UNION ALL SELECT 'sessions', 'isCongested', CAST(isCongested AS VARCHAR), count(*) FROM s GROUP BY 3
