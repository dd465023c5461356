-- Per committed batch and money column: linear quartiles, Q3 + 3·IQR and rows above it.
WITH ok AS (SELECT batch_id FROM import_batch WHERE status = 'completed'),
v AS (
  SELECT 'product_info' AS t, 'price' AS c, import_batch_id AS b, price AS x FROM product_info
  UNION ALL SELECT 'order_info', 'order_amount', import_batch_id, order_amount FROM order_info
  UNION ALL SELECT 'order_item', 'unit_price', import_batch_id, unit_price FROM order_item
  UNION ALL SELECT 'order_item', 'item_amount', import_batch_id, item_amount FROM order_item
  UNION ALL SELECT 'payment_info', 'payment_amount', import_batch_id, payment_amount FROM payment_info
  UNION ALL SELECT 'payment_info', 'coupon_discount', import_batch_id, coupon_discount FROM payment_info
  UNION ALL SELECT 'payment_info', 'promotion_discount', import_batch_id, promotion_discount FROM payment_info
  UNION ALL SELECT 'payment_info', 'shipping_fee', import_batch_id, shipping_fee FROM payment_info
  UNION ALL SELECT 'refund_info', 'refund_amount', import_batch_id, refund_amount FROM refund_info
  UNION ALL SELECT 'ads_info', 'cost', import_batch_id, cost FROM ads_info
  UNION ALL SELECT 'ad_attribution', 'attribution_amount', import_batch_id, attribution_amount FROM ad_attribution),
cv AS (SELECT * FROM v WHERE x IS NOT NULL AND b IN (SELECT batch_id FROM ok)),
q AS (SELECT t, c, b, round(quantile_cont(x::DOUBLE, 0.25), 4)::DECIMAL(24,4) AS q1,
             round(quantile_cont(x::DOUBLE, 0.75), 4)::DECIMAL(24,4) AS q3 FROM cv GROUP BY ALL)
SELECT q.t AS table_name, q.c AS column_name, q.b AS import_batch_id, q1, q3,
       (q3 + 3 * (q3 - q1))::DECIMAL(24,4) AS threshold,
       (SELECT count(*) FROM cv WHERE cv.t = q.t AND cv.c = q.c AND cv.b = q.b AND cv.x > q3 + 3 * (q3 - q1))::BIGINT AS outliers
FROM q
