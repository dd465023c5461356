-- Daily GMV outliers of [2026-03-01, 2026-04-01) with both evidences, plus severe baseline changes.
WITH o AS (
  SELECT DISTINCT * EXCLUDE (import_batch_id) FROM order_info
  WHERE import_batch_id IN (SELECT batch_id FROM import_batch WHERE status = 'completed')),
d AS (SELECT CAST(order_time AS DATE) AS day, coalesce(sum(order_amount), 0) AS gmv FROM o
      WHERE order_time >= TIMESTAMP '2026-03-01' AND order_time < TIMESTAMP '2026-04-01' GROUP BY 1),
s AS (SELECT count(*) AS n, quantile_cont(gmv::DOUBLE, 0.25) AS q1, quantile_cont(gmv::DOUBLE, 0.75) AS q3,
             avg(gmv::DOUBLE) AS mean, stddev_samp(gmv::DOUBLE) AS sd FROM d),
f AS (SELECT d.day, d.gmv FROM d, s WHERE s.n >= 8
        AND (gmv::DOUBLE < q1 - 1.5 * (q3 - q1) OR gmv::DOUBLE > q3 + 1.5 * (q3 - q1))
        AND (gmv::DOUBLE < mean - 3 * sd OR gmv::DOUBLE > mean + 3 * sd)),
p AS (SELECT TIMESTAMP '2026-03-01' AS s, TIMESTAMP '2026-04-01' AS e),
w AS (
  SELECT 0 AS wid, 'current' AS label, s AS ws, e AS we FROM p
  UNION ALL SELECT 1, 'day', s - (e - s), s FROM p
  UNION ALL SELECT 2, 'week', s - INTERVAL 7 DAY, e - INTERVAL 7 DAY FROM p
  UNION ALL SELECT 3, 'month', s - INTERVAL 1 MONTH, e - INTERVAL 1 MONTH FROM p),
g AS (SELECT w.wid, w.label,
             round(coalesce((SELECT sum(order_amount) FROM o WHERE order_time >= w.ws AND order_time < w.we), 0), 2) AS gmv
      FROM w),
c AS (SELECT gmv AS cur FROM g WHERE wid = 0)
SELECT 'gmv' AS metric, 'series' AS kind, day, gmv::DECIMAL(38,2) AS gmv, NULL::VARCHAR AS baseline,
       NULL::DECIMAL(38,4) AS change, 'iqr,three_sigma' AS evidences FROM f
UNION ALL
SELECT 'gmv', 'comparison', NULL, NULL, label, round((cur - gmv)::DOUBLE / abs(gmv), 4)::DECIMAL(38,4), 'severe_change'
FROM g, c WHERE wid > 0 AND gmv <> 0 AND abs((cur - gmv)::DOUBLE / abs(gmv)) > 0.30
