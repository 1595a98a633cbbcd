-- Delivered energy clipped to [0, 60] in 50 bins, with unclipped mean and median.
WITH src AS ({sessions}), v AS (SELECT CAST(least(greatest(kWhDelivered, 0.0), 60.0) AS DOUBLE) AS v FROM src WHERE (least(greatest(kWhDelivered, 0.0), 60.0)) IS NOT NULL),
b AS (SELECT min(v) AS rlo, max(v) AS rhi FROM v),
r AS (SELECT CASE WHEN rlo = rhi THEN rlo - 0.5 ELSE rlo END AS lo, CASE WHEN rlo = rhi THEN rhi + 0.5 ELSE rhi END AS hi, rlo FROM b),
w AS (SELECT lo, hi, (hi - lo) / 50.0 AS wd, rlo FROM r),
g AS (SELECT v.v, least(greatest(CAST(floor((v.v - w.lo) / w.wd) AS INTEGER), 0), 49) AS g, w.lo, w.wd FROM v, w),
f AS (SELECT least(greatest(CASE WHEN v < lo + g * wd THEN g - 1 WHEN g < 49 AND v >= lo + (g + 1) * wd THEN g + 1 ELSE g END, 0), 49) AS bin FROM g),
c AS (SELECT bin, count(*) AS row_count FROM f GROUP BY bin),
frame AS (SELECT CAST(i AS INTEGER) AS bin FROM range(50) t(i))
SELECT frame.bin,
    CASE WHEN w.rlo IS NOT NULL THEN w.lo + frame.bin * w.wd END AS bin_lower,
    CASE WHEN w.rlo IS NOT NULL THEN (CASE WHEN frame.bin = 49 THEN w.hi ELSE w.lo + (frame.bin + 1) * w.wd END) END AS bin_upper,
    coalesce(c.row_count, 0) AS row_count, s.mean_kwh, s.median_kwh
FROM frame CROSS JOIN w LEFT JOIN c ON frame.bin = c.bin CROSS JOIN (SELECT avg(kWhDelivered) AS mean_kwh, quantile_cont(kWhDelivered, 0.5) AS median_kwh FROM src) s
