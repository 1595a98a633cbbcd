-- Per episode revenue totals, overall gain and mean tariffs.
WITH r AS ({revenue}), a AS (
    SELECT episode, sum(bandit_total_revenue) AS total_bandit_revenue, sum(base_total_revenue) AS total_base_revenue, count(*) AS decisions,
        avg(bandit_tariff_kwh) AS mean_bandit_tariff, avg(rule_tariff_kwh) AS mean_rule_tariff
    FROM r GROUP BY episode
)
SELECT episode, total_bandit_revenue, total_base_revenue,
    CASE WHEN total_base_revenue > 0 THEN (total_bandit_revenue - total_base_revenue) / total_base_revenue * 100.0 ELSE 0.0 END AS overall_gain_pct,
    decisions, mean_bandit_tariff, mean_rule_tariff
FROM a
