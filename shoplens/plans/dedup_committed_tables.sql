-- Committed rows and distinct business keys per keyed table.
WITH ok AS (SELECT batch_id FROM import_batch WHERE status = 'completed'),
c AS (
  SELECT 'user_info' AS t, count(*) AS n, (SELECT count(*) FROM (SELECT DISTINCT user_id FROM user_info WHERE import_batch_id IN (SELECT batch_id FROM ok))) AS k FROM user_info WHERE import_batch_id IN (SELECT batch_id FROM ok)
  UNION ALL SELECT 'product_info', count(*), (SELECT count(*) FROM (SELECT DISTINCT product_id FROM product_info WHERE import_batch_id IN (SELECT batch_id FROM ok))) FROM product_info WHERE import_batch_id IN (SELECT batch_id FROM ok)
  UNION ALL SELECT 'order_info', count(*), (SELECT count(*) FROM (SELECT DISTINCT order_id FROM order_info WHERE import_batch_id IN (SELECT batch_id FROM ok))) FROM order_info WHERE import_batch_id IN (SELECT batch_id FROM ok)
  UNION ALL SELECT 'order_item', count(*), (SELECT count(*) FROM (SELECT DISTINCT order_id, product_id FROM order_item WHERE import_batch_id IN (SELECT batch_id FROM ok))) FROM order_item WHERE import_batch_id IN (SELECT batch_id FROM ok)
  UNION ALL SELECT 'traffic_visit', count(*), (SELECT count(*) FROM (SELECT DISTINCT visit_id FROM traffic_visit WHERE import_batch_id IN (SELECT batch_id FROM ok))) FROM traffic_visit WHERE import_batch_id IN (SELECT batch_id FROM ok)
  UNION ALL SELECT 'behavior_info', count(*), (SELECT count(*) FROM (SELECT DISTINCT event_id FROM behavior_info WHERE import_batch_id IN (SELECT batch_id FROM ok))) FROM behavior_info WHERE import_batch_id IN (SELECT batch_id FROM ok)
  UNION ALL SELECT 'ads_info', count(*), (SELECT count(*) FROM (SELECT DISTINCT ad_id, ad_date FROM ads_info WHERE import_batch_id IN (SELECT batch_id FROM ok))) FROM ads_info WHERE import_batch_id IN (SELECT batch_id FROM ok)
  UNION ALL SELECT 'ad_attribution', count(*), (SELECT count(*) FROM (SELECT DISTINCT order_id, ad_id, attributed_at FROM ad_attribution WHERE import_batch_id IN (SELECT batch_id FROM ok))) FROM ad_attribution WHERE import_batch_id IN (SELECT batch_id FROM ok))
SELECT t AS table_name, n::BIGINT AS committed_rows, k::BIGINT AS kept_rows, (n - k)::BIGINT AS removed_rows FROM c
