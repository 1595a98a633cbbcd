-- Panel rows cut into 15 equal batches in (timestamp, gridID) order.
WITH panel AS ({panel}), r AS (
    SELECT timestamp_idx, gridID,
        row_number() OVER (ORDER BY "timestamp" ASC NULLS LAST, gridID, timestamp_idx) AS r, count(*) OVER () AS n
    FROM panel
)
SELECT timestamp_idx, gridID, CAST(ceil(r / floor(n / 15)) AS INTEGER) AS episode
FROM r WHERE floor(n / 15) > 0 AND r <= floor(n / 15) * 15
