-- Decision rows without exploration: the greedy tariff of the prior policy and the rule tariff.
WITH sig AS ({signal}), rules AS ({rules}), prior(util_bin, tariff, q) AS (VALUES
    ('very_low', 8, 0.3), ('very_low', 10, 0.4), ('very_low', 12, 0.5), ('very_low', 15, 0.3), ('very_low', 18, 0.1), ('very_low', 21, 0.0), ('very_low', 24, 0.0),
    ('low', 8, 0.2), ('low', 10, 0.3), ('low', 12, 0.4), ('low', 15, 0.4), ('low', 18, 0.2), ('low', 21, 0.1), ('low', 24, 0.0),
    ('medium', 8, 0.0), ('medium', 10, 0.1), ('medium', 12, 0.2), ('medium', 15, 0.5), ('medium', 18, 0.2), ('medium', 21, 0.1), ('medium', 24, 0.0),
    ('high', 8, 0.0), ('high', 10, 0.0), ('high', 12, 0.1), ('high', 15, 0.2), ('high', 18, 0.5), ('high', 21, 0.4), ('high', 24, 0.3),
    ('very_high', 8, 0.0), ('very_high', 10, 0.0), ('very_high', 12, 0.0), ('very_high', 15, 0.1), ('very_high', 18, 0.3), ('very_high', 21, 0.5), ('very_high', 24, 0.6)
), allowed AS (
    SELECT * FROM prior WHERE (util_bin IN ('very_low', 'low') AND tariff <= 15) OR (util_bin IN ('high', 'very_high') AND tariff >= 15) OR util_bin = 'medium'
), greedy AS (
    SELECT util_bin, tariff AS greedy_tariff FROM (
        SELECT *, row_number() OVER (PARTITION BY util_bin ORDER BY q DESC, tariff) AS rn FROM allowed) WHERE rn = 1
), binned AS (
    SELECT sig.*, CASE WHEN mean_predicted_util < 0.2 THEN 'very_low' WHEN mean_predicted_util < 0.4 THEN 'low'
                       WHEN mean_predicted_util < 0.6 THEN 'medium' WHEN mean_predicted_util < 0.8 THEN 'high' ELSE 'very_high' END AS util_bin
    FROM sig
)
SELECT b.episode, b.gridID, b.hour, round(b.mean_predicted_util, 4) AS predicted_util, b.util_bin, r.pricing_action,
    CAST(g.greedy_tariff AS DOUBLE) AS bandit_tariff_kwh, r.rule_tariff_kwh, 15.0 AS base_tariff_kwh, r.predicted_revenue_this_hour,
    b.total_volume, b.is_CBD, b.total_chargers, round(b.congestion_prob, 4) AS congestion_prob, round(b.discount_prob, 4) AS discount_prob
FROM binned b JOIN greedy g ON b.util_bin = g.util_bin
JOIN rules r ON b.episode = r.episode AND b.gridID = r.gridID AND b.hour IS NOT DISTINCT FROM r.hour
