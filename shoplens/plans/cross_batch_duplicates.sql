-- Business keys found in two or more completed batches, per table and key shape.
WITH ok AS (SELECT batch_id FROM import_batch WHERE status = 'completed'),
k AS (
  SELECT 'user_info' AS t, 'user_id' AS shape, [user_id::VARCHAR] AS key, import_batch_id AS b FROM user_info WHERE import_batch_id IN (SELECT batch_id FROM ok)
  UNION ALL SELECT 'product_info', 'product_id', [product_id], import_batch_id FROM product_info WHERE import_batch_id IN (SELECT batch_id FROM ok)
  UNION ALL SELECT 'order_info', 'order_id', [order_id], import_batch_id FROM order_info WHERE import_batch_id IN (SELECT batch_id FROM ok)
  UNION ALL SELECT 'order_item', 'order_id,product_id', [order_id, product_id], import_batch_id FROM order_item WHERE import_batch_id IN (SELECT batch_id FROM ok)
  UNION ALL SELECT 'payment_info', 'payment_id', [payment_id], import_batch_id FROM payment_info WHERE import_batch_id IN (SELECT batch_id FROM ok) AND trim(coalesce(payment_id, '')) <> ''
  UNION ALL SELECT 'payment_info', 'order_id,paid_at,payment_amount', [order_id, paid_at::VARCHAR, payment_amount::VARCHAR], import_batch_id FROM payment_info WHERE import_batch_id IN (SELECT batch_id FROM ok)
  UNION ALL SELECT 'refund_info', 'refund_id', [refund_id], import_batch_id FROM refund_info WHERE import_batch_id IN (SELECT batch_id FROM ok) AND trim(coalesce(refund_id, '')) <> ''
  UNION ALL SELECT 'refund_info', 'order_id,refunded_at,refund_amount', [order_id, refunded_at::VARCHAR, refund_amount::VARCHAR], import_batch_id FROM refund_info WHERE import_batch_id IN (SELECT batch_id FROM ok)
  UNION ALL SELECT 'traffic_visit', 'visit_id', [visit_id], import_batch_id FROM traffic_visit WHERE import_batch_id IN (SELECT batch_id FROM ok)
  UNION ALL SELECT 'behavior_info', 'event_id', [event_id], import_batch_id FROM behavior_info WHERE import_batch_id IN (SELECT batch_id FROM ok)
  UNION ALL SELECT 'ads_info', 'ad_id,ad_date', [ad_id, ad_date::VARCHAR], import_batch_id FROM ads_info WHERE import_batch_id IN (SELECT batch_id FROM ok)
  UNION ALL SELECT 'ad_attribution', 'order_id,ad_id,attributed_at', [order_id, ad_id, attributed_at::VARCHAR], import_batch_id FROM ad_attribution WHERE import_batch_id IN (SELECT batch_id FROM ok)),
g AS (SELECT t, shape, key, count(DISTINCT b) AS nb, count(*) AS n FROM k GROUP BY ALL),
shapes AS (SELECT DISTINCT t, shape FROM k)
SELECT shapes.t AS table_name, shapes.shape AS key_shape,
       count(g.key)::BIGINT AS duplicate_keys, coalesce(sum(g.n), 0)::BIGINT AS rows_involved
FROM shapes LEFT JOIN g ON g.t = shapes.t AND g.shape = shapes.shape AND g.nb >= 2
GROUP BY ALL
