-- Every customer with registration, orders, money, visits and cart events, over rows that count once.
WITH ok AS (SELECT batch_id FROM import_batch WHERE status = 'completed'),
o AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY import_batch_id, order_time, order_amount NULLS LAST,
             channel NULLS LAST, order_status NULLS LAST, user_id) AS rn
      FROM order_info WHERE import_batch_id IN (SELECT batch_id FROM ok)),
i AS (SELECT DISTINCT * EXCLUDE (import_batch_id) FROM order_item WHERE import_batch_id IN (SELECT batch_id FROM ok)),
p AS (SELECT DISTINCT * EXCLUDE (import_batch_id) FROM payment_info WHERE import_batch_id IN (SELECT batch_id FROM ok)),
r AS (SELECT DISTINCT * EXCLUDE (import_batch_id) FROM refund_info WHERE import_batch_id IN (SELECT batch_id FROM ok)),
si AS (SELECT order_id, sum(quantity) AS units, count(DISTINCT product_id) AS products FROM i GROUP BY order_id),
sp AS (SELECT order_id, sum(payment_amount) AS paid, min(paid_at) AS first_paid_at FROM p
       WHERE lower(trim(coalesce(payment_status, ''))) IN ('success', 'paid', '支付成功', '已支付') GROUP BY order_id),
sr AS (SELECT order_id, sum(refund_amount) AS refunded FROM r
       WHERE lower(trim(coalesce(refund_status, ''))) IN ('success', 'refunded', '退款成功', '已退款') GROUP BY order_id),
sa AS (SELECT order_id, count(DISTINCT ad_id) AS ads FROM ad_attribution
       WHERE import_batch_id IN (SELECT batch_id FROM ok) GROUP BY order_id),
facts AS (
SELECT order_id, user_id, order_time, channel, order_status, order_amount,
       coalesce(units, 0)::BIGINT AS units, coalesce(products, 0)::BIGINT AS products,
       coalesce(paid, 0)::DECIMAL(38,2) AS paid, first_paid_at,
       coalesce(refunded, 0)::DECIMAL(38,2) AS refunded, coalesce(ads, 0)::BIGINT AS ads
FROM o LEFT JOIN si USING (order_id) LEFT JOIN sp USING (order_id) LEFT JOIN sr USING (order_id)
LEFT JOIN sa USING (order_id)
WHERE rn = 1),
u AS (SELECT trim(user_id) AS user_id, min(register_time) AS registered_at FROM user_info
      WHERE import_batch_id IN (SELECT batch_id FROM ok) GROUP BY 1),
f AS (SELECT trim(user_id) AS user_id, count(*) AS orders, sum(units) AS units, sum(paid) AS paid, sum(refunded) AS refunded,
             min(first_paid_at) AS first_paid_at, max(order_time) AS last_order_at FROM facts GROUP BY 1),
t AS (SELECT trim(user_id) AS user_id, count(*) AS visits, max(visited_at) AS last_visit_at
      FROM (SELECT DISTINCT * EXCLUDE (import_batch_id) FROM traffic_visit
            WHERE import_batch_id IN (SELECT batch_id FROM ok)) GROUP BY 1),
b AS (SELECT trim(user_id) AS user_id, count(*) FILTER (lower(trim(event_type)) IN ('add_to_cart', '加购')) AS cart_events
      FROM (SELECT DISTINCT * EXCLUDE (import_batch_id) FROM behavior_info
            WHERE import_batch_id IN (SELECT batch_id FROM ok)) GROUP BY 1)
SELECT user_id, registered_at, coalesce(orders, 0)::BIGINT AS orders, coalesce(units, 0)::BIGINT AS units,
       coalesce(paid, 0)::DECIMAL(38,2) AS paid, coalesce(refunded, 0)::DECIMAL(38,2) AS refunded, first_paid_at,
       last_order_at, coalesce(visits, 0)::BIGINT AS visits, last_visit_at, coalesce(cart_events, 0)::BIGINT AS cart_events
FROM u FULL JOIN f USING (user_id) FULL JOIN t USING (user_id) FULL JOIN b USING (user_id)
WHERE user_id <> ''
