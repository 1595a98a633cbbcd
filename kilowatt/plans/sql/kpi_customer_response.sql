-- Mean price change and the implied response per episode.
WITH w AS ({what_if}), a AS (SELECT episode, avg(price_change_pct) AS m FROM w GROUP BY episode)
SELECT episode, round(m, 3) AS avg_price_change_pct, round(m * -0.3, 3) AS customer_response_rate, -0.3 AS elasticity_assumption FROM a
