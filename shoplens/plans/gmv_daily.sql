-- Daily GMV of committed, copy-free orders, days with orders only, 2025-01-01 .. 2026-06-30.
WITH o AS (
  SELECT DISTINCT * EXCLUDE (import_batch_id) FROM order_info
  WHERE import_batch_id IN (SELECT batch_id FROM import_batch WHERE status = 'completed'))
SELECT CAST(order_time AS DATE) AS day, coalesce(sum(order_amount), 0)::DECIMAL(38,2) AS gmv
FROM o WHERE order_time >= TIMESTAMP '2025-01-01' AND order_time < TIMESTAMP '2026-07-01'
GROUP BY 1
