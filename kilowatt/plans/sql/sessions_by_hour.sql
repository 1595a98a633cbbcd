-- Sessions per connect hour with its fixed price class.
WITH s AS ({sessions})
SELECT hour, count(*) AS sessions,
    CASE WHEN hour BETWEEN 14 AND 17 THEN 'surge' WHEN hour BETWEEN 4 AND 13 THEN 'discount' ELSE 'standard' END AS price_class
FROM s GROUP BY hour
