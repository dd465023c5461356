-- Days of [2026-01-01, 2026-07-01) whose GMV lies outside the IQR or three-sigma bounds.
WITH o AS (
  SELECT DISTINCT * EXCLUDE (import_batch_id) FROM order_info
  WHERE import_batch_id IN (SELECT batch_id FROM import_batch WHERE status = 'completed')),
d AS (SELECT CAST(order_time AS DATE) AS day, coalesce(sum(order_amount), 0) AS gmv FROM o
      WHERE order_time >= TIMESTAMP '2026-01-01' AND order_time < TIMESTAMP '2026-07-01' GROUP BY 1),
s AS (SELECT count(*) AS n, quantile_cont(gmv::DOUBLE, 0.25) AS q1, quantile_cont(gmv::DOUBLE, 0.75) AS q3,
             avg(gmv::DOUBLE) AS mean, stddev_samp(gmv::DOUBLE) AS sd FROM d),
f AS (SELECT d.day, d.gmv,
             (gmv::DOUBLE < q1 - 1.5 * (q3 - q1) OR gmv::DOUBLE > q3 + 1.5 * (q3 - q1)) AS iqr,
             (gmv::DOUBLE < mean - 3 * sd OR gmv::DOUBLE > mean + 3 * sd) AS sig
      FROM d, s WHERE s.n >= 8)
SELECT day, gmv::DECIMAL(38,2) AS gmv,
       CASE WHEN iqr AND sig THEN 'iqr,three_sigma' WHEN iqr THEN 'iqr' ELSE 'three_sigma' END AS evidences,
       iqr AND sig AS valuable
FROM f WHERE iqr OR sig
