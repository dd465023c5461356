-- Daily GMV with every day of 2025-01-01 .. 2026-06-30 present, zero where no order exists.
WITH o AS (
  SELECT DISTINCT * EXCLUDE (import_batch_id) FROM order_info
  WHERE import_batch_id IN (SELECT batch_id FROM import_batch WHERE status = 'completed')),
d AS (SELECT CAST(order_time AS DATE) AS day, sum(order_amount) AS gmv FROM o
      WHERE order_time >= TIMESTAMP '2025-01-01' AND order_time < TIMESTAMP '2026-07-01' GROUP BY 1),
days AS (SELECT CAST(range AS DATE) AS day FROM range(DATE '2025-01-01', DATE '2026-07-01', INTERVAL 1 DAY))
SELECT days.day, coalesce(d.gmv, 0)::DECIMAL(38,2) AS gmv FROM days LEFT JOIN d USING (day)
