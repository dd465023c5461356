-- Committed child rows whose reference value has no committed parent, for the ten relations.
WITH ok AS (SELECT batch_id FROM import_batch WHERE status = 'completed'),
u AS (SELECT DISTINCT * EXCLUDE (import_batch_id) FROM user_info WHERE import_batch_id IN (SELECT batch_id FROM ok)),
pr AS (SELECT DISTINCT * EXCLUDE (import_batch_id) FROM product_info WHERE import_batch_id IN (SELECT batch_id FROM ok)),
o AS (SELECT DISTINCT * EXCLUDE (import_batch_id) FROM order_info WHERE import_batch_id IN (SELECT batch_id FROM ok)),
i AS (SELECT DISTINCT * EXCLUDE (import_batch_id) FROM order_item WHERE import_batch_id IN (SELECT batch_id FROM ok)),
p AS (SELECT DISTINCT * EXCLUDE (import_batch_id) FROM payment_info WHERE import_batch_id IN (SELECT batch_id FROM ok)),
r AS (SELECT DISTINCT * EXCLUDE (import_batch_id) FROM refund_info WHERE import_batch_id IN (SELECT batch_id FROM ok)),
b AS (SELECT DISTINCT * EXCLUDE (import_batch_id) FROM behavior_info WHERE import_batch_id IN (SELECT batch_id FROM ok)),
v AS (SELECT DISTINCT * EXCLUDE (import_batch_id) FROM traffic_visit WHERE import_batch_id IN (SELECT batch_id FROM ok)),
a AS (SELECT DISTINCT * EXCLUDE (import_batch_id) FROM ads_info WHERE import_batch_id IN (SELECT batch_id FROM ok)),
t AS (SELECT DISTINCT * EXCLUDE (import_batch_id) FROM ad_attribution WHERE import_batch_id IN (SELECT batch_id FROM ok))
SELECT 'order_info.user_id' AS relation, count(*) FILTER (WHERE user_id NOT IN (SELECT user_id FROM u WHERE user_id IS NOT NULL))::BIGINT AS missing_parent, count(*)::BIGINT AS checked_rows FROM o WHERE user_id IS NOT NULL
UNION ALL SELECT 'order_item.order_id', count(*) FILTER (WHERE order_id NOT IN (SELECT order_id FROM o)), count(*) FROM i WHERE order_id IS NOT NULL
UNION ALL SELECT 'order_item.product_id', count(*) FILTER (WHERE product_id NOT IN (SELECT product_id FROM pr)), count(*) FROM i WHERE product_id IS NOT NULL
UNION ALL SELECT 'payment_info.order_id', count(*) FILTER (WHERE order_id NOT IN (SELECT order_id FROM o)), count(*) FROM p WHERE order_id IS NOT NULL
UNION ALL SELECT 'refund_info.order_id', count(*) FILTER (WHERE order_id NOT IN (SELECT order_id FROM o)), count(*) FROM r WHERE order_id IS NOT NULL
UNION ALL SELECT 'behavior_info.user_id', count(*) FILTER (WHERE user_id NOT IN (SELECT user_id FROM u WHERE user_id IS NOT NULL)), count(*) FROM b WHERE user_id IS NOT NULL
UNION ALL SELECT 'behavior_info.product_id', count(*) FILTER (WHERE product_id NOT IN (SELECT product_id FROM pr)), count(*) FROM b WHERE product_id IS NOT NULL
UNION ALL SELECT 'behavior_info.visit_id', count(*) FILTER (WHERE visit_id NOT IN (SELECT visit_id FROM v)), count(*) FROM b WHERE visit_id IS NOT NULL
UNION ALL SELECT 'ad_attribution.order_id', count(*) FILTER (WHERE order_id NOT IN (SELECT order_id FROM o)), count(*) FROM t WHERE order_id IS NOT NULL
UNION ALL SELECT 'ad_attribution.ad_id', count(*) FILTER (WHERE ad_id NOT IN (SELECT ad_id FROM a)), count(*) FROM t WHERE ad_id IS NOT NULL
