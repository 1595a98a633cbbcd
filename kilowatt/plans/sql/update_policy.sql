-- The prior policy after folding in every decision's reward in (episode, gridID, hour) order.
WITH rw AS ({rewards}), prior(util_bin, tariff, q) AS (VALUES
    ('very_low', 8, 0.3), ('very_low', 10, 0.4), ('very_low', 12, 0.5), ('very_low', 15, 0.3), ('very_low', 18, 0.1), ('very_low', 21, 0.0), ('very_low', 24, 0.0),
    ('low', 8, 0.2), ('low', 10, 0.3), ('low', 12, 0.4), ('low', 15, 0.4), ('low', 18, 0.2), ('low', 21, 0.1), ('low', 24, 0.0),
    ('medium', 8, 0.0), ('medium', 10, 0.1), ('medium', 12, 0.2), ('medium', 15, 0.5), ('medium', 18, 0.2), ('medium', 21, 0.1), ('medium', 24, 0.0),
    ('high', 8, 0.0), ('high', 10, 0.0), ('high', 12, 0.1), ('high', 15, 0.2), ('high', 18, 0.5), ('high', 21, 0.4), ('high', 24, 0.3),
    ('very_high', 8, 0.0), ('very_high', 10, 0.0), ('very_high', 12, 0.0), ('very_high', 15, 0.1), ('very_high', 18, 0.3), ('very_high', 21, 0.5), ('very_high', 24, 0.6)
), ranked AS (
    SELECT util_bin, tariff, reward,
        row_number() OVER (PARTITION BY util_bin, tariff ORDER BY episode, gridID, hour) AS i,
        count(*) OVER (PARTITION BY util_bin, tariff) AS m
    FROM rw WHERE reward IS NOT NULL
), folded AS (
    SELECT util_bin, tariff, max(m) AS m, sum(0.1 * pow(0.9, m - i) * reward) AS s FROM ranked GROUP BY util_bin, tariff
)
SELECT p.util_bin, CAST(p.tariff AS INTEGER) AS tariff,
    CASE WHEN f.m > 0 THEN pow(0.9, f.m) * p.q + f.s ELSE p.q END AS q, CAST(coalesce(f.m, 0) AS BIGINT) AS n
FROM prior p LEFT JOIN folded f ON p.util_bin = f.util_bin AND p.tariff = f.tariff
