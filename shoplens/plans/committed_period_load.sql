-- Committed order rows with order_time in [2026-03-01 - 365 days, 2026-04-01), repeats kept.
SELECT o.* FROM order_info o
WHERE o.import_batch_id IN (SELECT batch_id FROM import_batch WHERE status = 'completed')
  AND o.order_time >= TIMESTAMP '2026-03-01' - INTERVAL 365 DAY AND o.order_time < TIMESTAMP '2026-04-01'
