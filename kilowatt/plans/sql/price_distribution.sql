-- Tariff multiplier in 60 bins classed by level, with the observed min and max.
WITH src AS ({panel}), v AS (SELECT CAST(price AS DOUBLE) AS v FROM src WHERE (price) IS NOT NULL),
b AS (SELECT min(v) AS rlo, max(v) AS rhi FROM v),
r AS (SELECT CASE WHEN rlo = rhi THEN rlo - 0.5 ELSE rlo END AS lo, CASE WHEN rlo = rhi THEN rhi + 0.5 ELSE rhi END AS hi, rlo FROM b),
w AS (SELECT lo, hi, (hi - lo) / 60.0 AS wd, rlo FROM r),
g AS (SELECT v.v, least(greatest(CAST(floor((v.v - w.lo) / w.wd) AS INTEGER), 0), 59) AS g, w.lo, w.wd FROM v, w),
f AS (SELECT least(greatest(CASE WHEN v < lo + g * wd THEN g - 1 WHEN g < 59 AND v >= lo + (g + 1) * wd THEN g + 1 ELSE g END, 0), 59) AS bin FROM g),
c AS (SELECT bin, count(*) AS row_count FROM f GROUP BY bin),
frame AS (SELECT CAST(i AS INTEGER) AS bin FROM range(60) t(i))
SELECT frame.bin,
    CASE WHEN w.rlo IS NOT NULL THEN w.lo + frame.bin * w.wd END AS bin_lower,
    CASE WHEN w.rlo IS NOT NULL THEN (CASE WHEN frame.bin = 59 THEN w.hi ELSE w.lo + (frame.bin + 1) * w.wd END) END AS bin_upper,
    coalesce(c.row_count, 0) AS row_count, CASE WHEN w.lo + frame.bin * w.wd < 0.8 THEN 'discount' WHEN w.lo + frame.bin * w.wd > 1.1 THEN 'surge' ELSE 'standard' END AS level, s.min_price, s.max_price
FROM frame CROSS JOIN w LEFT JOIN c ON frame.bin = c.bin CROSS JOIN (SELECT min(price) AS min_price, max(price) AS max_price FROM src) s
