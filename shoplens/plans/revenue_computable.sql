-- Whether every line of orders paid in [2026-03-01, 2026-04-01) has a revenue.
WITH ok AS (SELECT batch_id FROM import_batch WHERE status = 'completed'),
p AS (SELECT DISTINCT * EXCLUDE (import_batch_id) FROM payment_info WHERE import_batch_id IN (SELECT batch_id FROM ok)),
i AS (SELECT DISTINCT * EXCLUDE (import_batch_id) FROM order_item WHERE import_batch_id IN (SELECT batch_id FROM ok)),
paid AS (SELECT DISTINCT order_id FROM p
         WHERE paid_at >= TIMESTAMP '2026-03-01' AND paid_at < TIMESTAMP '2026-04-01'
           AND lower(trim(coalesce(payment_status, ''))) IN ('success', 'paid', '支付成功', '已支付')),
c AS (SELECT count(*) FILTER (WHERE item_amount IS NULL AND (unit_price IS NULL OR quantity IS NULL))::BIGINT AS n
      FROM i WHERE order_id IN (SELECT order_id FROM paid))
SELECT n = 0 AS computable, n AS offending_lines,
       CASE WHEN n > 0 THEN 'missing_item_amount_and_unit_price' END AS reason FROM c
