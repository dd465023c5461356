-- GMV of [2026-03-01, 2026-04-01) graded against the day, week and month baselines.
WITH o AS (
  SELECT DISTINCT * EXCLUDE (import_batch_id) FROM order_info
  WHERE import_batch_id IN (SELECT batch_id FROM import_batch WHERE status = 'completed')),
p AS (SELECT TIMESTAMP '2026-03-01' AS s, TIMESTAMP '2026-04-01' AS e),
w AS (
  SELECT 0 AS wid, 'current' AS label, s AS ws, e AS we FROM p
  UNION ALL SELECT 1, 'day', s - (e - s), s FROM p
  UNION ALL SELECT 2, 'week', s - INTERVAL 7 DAY, e - INTERVAL 7 DAY FROM p
  UNION ALL SELECT 3, 'month', s - INTERVAL 1 MONTH, e - INTERVAL 1 MONTH FROM p),
g AS (SELECT w.wid, w.label, w.ws, w.we,
             round(coalesce((SELECT sum(order_amount) FROM o WHERE order_time >= w.ws AND order_time < w.we), 0), 2) AS gmv
      FROM w),
c AS (SELECT gmv AS cur FROM g WHERE wid = 0)
SELECT label AS baseline, ws AS window_start, we AS window_end, cur::DECIMAL(38,2) AS current_value,
       gmv::DECIMAL(38,2) AS baseline_value,
       CASE WHEN gmv <> 0 THEN round((cur - gmv)::DOUBLE / abs(gmv), 4) END::DECIMAL(38,4) AS change,
       CASE WHEN gmv = 0 THEN NULL
            WHEN abs((cur - gmv)::DOUBLE / abs(gmv)) < 0.05 THEN 'normal'
            WHEN abs((cur - gmv)::DOUBLE / abs(gmv)) < 0.15 THEN 'mild'
            WHEN abs((cur - gmv)::DOUBLE / abs(gmv)) <= 0.30 THEN 'significant'
            ELSE 'severe' END AS level,
       gmv <> 0 AS available, CASE WHEN gmv = 0 THEN 'zero_baseline' END AS reason
FROM g, c WHERE wid > 0
