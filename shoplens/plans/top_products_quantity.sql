-- Ten products with most units in orders paid in [2026-03-01, 2026-04-01), names from the first batch.
WITH ok AS (SELECT batch_id FROM import_batch WHERE status = 'completed'),
p AS (SELECT DISTINCT * EXCLUDE (import_batch_id) FROM payment_info WHERE import_batch_id IN (SELECT batch_id FROM ok)),
i AS (SELECT DISTINCT * EXCLUDE (import_batch_id) FROM order_item WHERE import_batch_id IN (SELECT batch_id FROM ok)),
paid AS (SELECT DISTINCT order_id FROM p
         WHERE paid_at >= TIMESTAMP '2026-03-01' AND paid_at < TIMESTAMP '2026-04-01'
           AND lower(trim(coalesce(payment_status, ''))) IN ('success', 'paid', '支付成功', '已支付')),
agg AS (SELECT product_id, sum(quantity)::BIGINT AS quantity FROM i WHERE order_id IN (SELECT order_id FROM paid) GROUP BY product_id),
names AS (SELECT product_id, arg_min(product_name, (import_batch_id, product_name)) AS product_name
          FROM product_info WHERE import_batch_id IN (SELECT batch_id FROM ok) GROUP BY product_id),
ranked AS (SELECT row_number() OVER (ORDER BY quantity DESC, product_id) AS rank, * FROM agg)
SELECT rank::INTEGER AS rank, ranked.product_id, names.product_name, quantity
FROM ranked LEFT JOIN names USING (product_id) WHERE rank <= 10
