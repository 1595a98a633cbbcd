-- Rule tariff from predicted utilisation and the hour's mean session revenue.
WITH sig AS ({signal}), rev AS ({hourly}), j AS (
    SELECT sig.*, coalesce(rev.predicted_revenue, 134.14) AS r FROM sig LEFT JOIN rev ON sig.hour = rev.hour
)
SELECT episode, gridID, hour,
    CASE WHEN mean_predicted_util > 0.8 THEN 'surge' WHEN mean_predicted_util < 0.3 THEN 'discount' ELSE 'standard' END AS pricing_action,
    CASE WHEN mean_predicted_util > 0.8 THEN (CASE WHEN r > 134.14 THEN 21.0 ELSE 18.0 END)
         WHEN mean_predicted_util < 0.3 THEN (CASE WHEN r < 0.8 * 134.14 THEN 8.0 ELSE 12.0 END) ELSE 15.0 END AS rule_tariff_kwh,
    round(r, 2) AS predicted_revenue_this_hour
FROM j
