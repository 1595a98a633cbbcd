-- Mean utilisation before and after per episode.
-- The mean of 4-place utilisations is rounded exactly from integer sums.
WITH w AS ({what_if}), a AS (
    SELECT episode, avg(predicted_util) AS b, avg(simulated_util_after) AS a,
        sum(CAST(round(predicted_util * 10000) AS BIGINT)) AS s, count(predicted_util) AS n
    FROM w GROUP BY episode
)
SELECT episode, sign(s) * ((2 * abs(s) + n) // (2 * n)) / 10000.0 AS charger_util_before, round(a, 4) AS charger_util_after, round(a - b, 4) AS charger_util_change FROM a
