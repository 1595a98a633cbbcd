-- Count, mean, sample stddev, min, quartiles and max of the main session measures.
WITH s AS ({sessions}), long AS (
    SELECT unnest(['kWhDelivered', 'session_duration_hr', 'charging_duration_hr', 'idle_time_hr', 'charger_util_rate', 'revenue_per_session', 'price_sensitivity']) AS column_name,
           unnest([kWhDelivered, session_duration_hr, charging_duration_hr, idle_time_hr, charger_util_rate, revenue_per_session, price_sensitivity]) AS v
    FROM s
)
SELECT column_name, count(v) AS count, avg(v) AS mean, CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS stddev, min(v) AS min,
    quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM long GROUP BY column_name
