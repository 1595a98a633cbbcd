-- Queue before (episode panel rows) and after (scaled by utilisation) and minutes saved.
WITH panel AS ({panel}), e AS ({episodes}), w AS ({what_if}),
q AS (SELECT e.episode, avg(p.queue_length_proxy) AS qb FROM e JOIN panel p ON e.timestamp_idx = p.timestamp_idx AND e.gridID = p.gridID GROUP BY e.episode),
u AS (SELECT episode, avg(predicted_util) AS b, avg(simulated_util_after) AS a FROM w GROUP BY episode),
j AS (SELECT u.episode, q.qb, q.qb * CASE WHEN u.b = 0 THEN 1.0 ELSE u.a / u.b END AS qa FROM u LEFT JOIN q ON u.episode = q.episode)
SELECT episode, round(qb, 4) AS queue_before, round(qa, 4) AS queue_after, round((qb - qa) * 5.0, 2) AS wait_reduction_minutes FROM j
