-- Per batch: whether its dataset id was missing, when its file was last uploaded again, and its outlier rows.
WITH ok AS (SELECT * FROM import_batch WHERE status = 'completed'),
rows_with_money AS (
  SELECT 'product_info' AS t, import_batch_id AS b, [price] AS money FROM product_info
  UNION ALL SELECT 'order_info', import_batch_id, [order_amount] FROM order_info
  UNION ALL SELECT 'order_item', import_batch_id, [unit_price, item_amount] FROM order_item
  UNION ALL SELECT 'payment_info', import_batch_id,
                   [payment_amount, coupon_discount, promotion_discount, shipping_fee] FROM payment_info
  UNION ALL SELECT 'refund_info', import_batch_id, [refund_amount] FROM refund_info
  UNION ALL SELECT 'ads_info', import_batch_id, [cost] FROM ads_info
  UNION ALL SELECT 'ad_attribution', import_batch_id, [attribution_amount] FROM ad_attribution),
cells AS (
  SELECT t, b, r, unnest(money) AS x, generate_subscripts(money, 1) AS c
  FROM (SELECT *, row_number() OVER () AS r FROM rows_with_money WHERE b IN (SELECT batch_id FROM ok))),
quartiles AS (
  SELECT t, b, c, round(quantile_cont(x::DOUBLE, 0.25), 4)::DECIMAL(24,4) AS q1,
         round(quantile_cont(x::DOUBLE, 0.75), 4)::DECIMAL(24,4) AS q3 FROM cells WHERE x IS NOT NULL GROUP BY ALL),
outliers AS (
  SELECT b, count(DISTINCT r) AS n FROM cells JOIN quartiles USING (t, b, c) WHERE x > q3 + 3 * (q3 - q1) GROUP BY b),
reuse AS (
  SELECT batch_id, max(uploaded_at) AS last_accessed_at FROM ok JOIN upload_rows USING (file_hash) GROUP BY batch_id)
SELECT batch_id, dataset_id IS NULL AS id_filled, last_accessed_at, coalesce(n, 0)::BIGINT AS outlier_rows,
       dataset_id IS NULL OR last_accessed_at IS NOT NULL OR coalesce(n, 0) > 0 AS changed
FROM import_batch LEFT JOIN reuse USING (batch_id) LEFT JOIN outliers ON b = batch_id
