-- Revenue per kWh by connect hour, as a sum and a mean.
WITH s AS ({sessions})
SELECT hour, coalesce(sum(revenue_per_kWh), 0.0) AS revenue_per_kwh_sum, avg(revenue_per_kWh) AS revenue_per_kwh_mean, count(*) AS sessions
FROM s GROUP BY hour
