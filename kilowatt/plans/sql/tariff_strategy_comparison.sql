-- Per episode, bandit against rule tariffs, both against the flat tariff.
WITH r AS ({revenue}), a AS (
    SELECT episode, count(*) AS decisions, sum(bandit_total_revenue) AS bandit_revenue, sum(rule_total_revenue) AS rule_revenue,
        sum(base_total_revenue) AS base_revenue, count(*) FILTER (WHERE bandit_tariff_kwh <> rule_tariff_kwh) AS disagreements
    FROM r GROUP BY episode
)
SELECT episode, decisions, bandit_revenue, rule_revenue, base_revenue,
    CASE WHEN base_revenue > 0 THEN (bandit_revenue - base_revenue) / base_revenue * 100.0 ELSE 0.0 END AS bandit_gain_pct,
    CASE WHEN base_revenue > 0 THEN (rule_revenue - base_revenue) / base_revenue * 100.0 ELSE 0.0 END AS rule_gain_pct,
    disagreements, CASE WHEN bandit_revenue > rule_revenue THEN 'bandit' ELSE 'rule' END AS better
FROM a
