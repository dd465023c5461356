-- GMV of committed, copy-free orders placed in [2026-03-01, 2026-04-01).
WITH o AS (
  SELECT DISTINCT * EXCLUDE (import_batch_id) FROM order_info
  WHERE import_batch_id IN (SELECT batch_id FROM import_batch WHERE status = 'completed'))
SELECT 'gmv' AS metric, round(coalesce(sum(order_amount), 0), 2)::DECIMAL(38,4) AS value,
       true AS available, NULL::VARCHAR AS reason
FROM o WHERE order_time >= TIMESTAMP '2026-03-01' AND order_time < TIMESTAMP '2026-04-01'
