-- Units, revenue and lines per product over orders paid in [2026-03-01, 2026-04-01).
WITH ok AS (SELECT batch_id FROM import_batch WHERE status = 'completed'),
p AS (SELECT DISTINCT * EXCLUDE (import_batch_id) FROM payment_info WHERE import_batch_id IN (SELECT batch_id FROM ok)),
i AS (SELECT DISTINCT * EXCLUDE (import_batch_id) FROM order_item WHERE import_batch_id IN (SELECT batch_id FROM ok)),
paid AS (SELECT DISTINCT order_id FROM p
         WHERE paid_at >= TIMESTAMP '2026-03-01' AND paid_at < TIMESTAMP '2026-04-01'
           AND lower(trim(coalesce(payment_status, ''))) IN ('success', 'paid', '支付成功', '已支付'))
SELECT product_id, sum(quantity)::BIGINT AS quantity,
       CASE WHEN count(*) FILTER (WHERE coalesce(item_amount, unit_price * quantity) IS NULL) = 0
            THEN sum(coalesce(item_amount, unit_price * quantity)) END::DECIMAL(38,2) AS revenue,
       count(*)::BIGINT AS lines
FROM i WHERE order_id IN (SELECT order_id FROM paid) GROUP BY product_id
