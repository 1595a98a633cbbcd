-- District-hours recommended per zone, per episode.
WITH sig AS ({signal})
SELECT episode, count(*) AS district_hours, count(*) FILTER (WHERE pricing_recommendation = 'surge') AS surge_count,
    count(*) FILTER (WHERE pricing_recommendation = 'discount') AS discount_count,
    count(*) FILTER (WHERE pricing_recommendation = 'standard') AS standard_count, avg(mean_predicted_util) AS mean_predicted_util
FROM sig GROUP BY episode
