-- Bandit, rule and flat revenue per decision, their gains and off-peak exposure.
WITH d AS ({decisions}), r AS (
    SELECT *, bandit_tariff_kwh * 9.0 AS bandit_rev_per_session, rule_tariff_kwh * 9.0 AS rule_rev_per_session, 134.14 * total_volume AS base_total_revenue
    FROM d
), t AS (
    SELECT *, bandit_rev_per_session * total_volume AS bandit_total_revenue, rule_rev_per_session * total_volume AS rule_total_revenue FROM r
)
SELECT episode, gridID, hour, predicted_util, util_bin, pricing_action, bandit_tariff_kwh, rule_tariff_kwh, base_tariff_kwh,
    predicted_revenue_this_hour, total_volume, is_CBD, total_chargers, congestion_prob, discount_prob,
    bandit_rev_per_session, bandit_total_revenue, rule_rev_per_session, rule_total_revenue, base_total_revenue,
    CASE WHEN base_total_revenue = 0 THEN 0.0 ELSE round((bandit_total_revenue - base_total_revenue) / base_total_revenue * 100.0, 3) END AS bandit_revenue_gain_pct,
    CASE WHEN base_total_revenue = 0 THEN 0.0 ELSE round((rule_total_revenue - base_total_revenue) / base_total_revenue * 100.0, 3) END AS rule_revenue_gain_pct,
    total_volume * discount_prob AS off_peak_sessions, CAST(predicted_util < 0.3 AS INTEGER) AS in_discount_zone
FROM t
