-- Committed batches of each table, and how many of their rows a smaller committed batch delivered.
WITH ok AS (SELECT batch_id FROM import_batch WHERE status = 'completed'),
r AS (
  SELECT 'user_info' AS table_name, import_batch_id,
         min(import_batch_id) OVER (PARTITION BY user_id, user_name, phone, email, register_time, age) AS first
  FROM user_info WHERE import_batch_id IN (SELECT batch_id FROM ok)
  UNION ALL SELECT 'product_info' AS table_name, import_batch_id,
         min(import_batch_id) OVER (PARTITION BY product_id, product_name, category, brand, price, stock) AS first
  FROM product_info WHERE import_batch_id IN (SELECT batch_id FROM ok)
  UNION ALL SELECT 'order_info' AS table_name, import_batch_id,
         min(import_batch_id) OVER (PARTITION BY order_id, user_id, order_time, channel, order_status, order_amount) AS first
  FROM order_info WHERE import_batch_id IN (SELECT batch_id FROM ok)
  UNION ALL SELECT 'order_item' AS table_name, import_batch_id,
         min(import_batch_id) OVER (PARTITION BY order_id, product_id, quantity, unit_price, item_amount) AS first
  FROM order_item WHERE import_batch_id IN (SELECT batch_id FROM ok)
  UNION ALL SELECT 'payment_info' AS table_name, import_batch_id,
         min(import_batch_id) OVER (PARTITION BY payment_id, order_id, paid_at, payment_amount, payment_method, payment_status, coupon_discount, promotion_discount, shipping_fee) AS first
  FROM payment_info WHERE import_batch_id IN (SELECT batch_id FROM ok)
  UNION ALL SELECT 'refund_info' AS table_name, import_batch_id,
         min(import_batch_id) OVER (PARTITION BY refund_id, order_id, refund_amount, refunded_at, refund_reason, refund_status, refund_quantity) AS first
  FROM refund_info WHERE import_batch_id IN (SELECT batch_id FROM ok)
  UNION ALL SELECT 'traffic_visit' AS table_name, import_batch_id,
         min(import_batch_id) OVER (PARTITION BY visit_id, visited_at, user_id, channel, page_url, device_id) AS first
  FROM traffic_visit WHERE import_batch_id IN (SELECT batch_id FROM ok)
  UNION ALL SELECT 'behavior_info' AS table_name, import_batch_id,
         min(import_batch_id) OVER (PARTITION BY event_id, event_type, occurred_at, user_id, product_id, visit_id) AS first
  FROM behavior_info WHERE import_batch_id IN (SELECT batch_id FROM ok)
  UNION ALL SELECT 'ads_info' AS table_name, import_batch_id,
         min(import_batch_id) OVER (PARTITION BY ad_id, ad_date, campaign_id, channel, impressions, clicks, cost) AS first
  FROM ads_info WHERE import_batch_id IN (SELECT batch_id FROM ok)
  UNION ALL SELECT 'ad_attribution' AS table_name, import_batch_id,
         min(import_batch_id) OVER (PARTITION BY order_id, ad_id, attributed_at, user_id, attribution_amount, attribution_type) AS first
  FROM ad_attribution WHERE import_batch_id IN (SELECT batch_id FROM ok))
SELECT table_name, import_batch_id, count(*)::BIGINT AS row_count,
       count(*) FILTER (WHERE import_batch_id > first)::BIGINT AS repeated_rows, bool_and(import_batch_id > first) AS redundant
FROM r GROUP BY table_name, import_batch_id
