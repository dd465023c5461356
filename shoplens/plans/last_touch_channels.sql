-- Orders and their money by the channel of the customer's last visit in the seven days before, [2025-01-01, 2026-07-01).
WITH ok AS (SELECT batch_id FROM import_batch WHERE status = 'completed'),
o AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY import_batch_id, order_time, order_amount NULLS LAST,
             channel NULLS LAST, order_status NULLS LAST, user_id) AS rn
      FROM order_info WHERE import_batch_id IN (SELECT batch_id FROM ok)),
p AS (SELECT DISTINCT * EXCLUDE (import_batch_id) FROM payment_info WHERE import_batch_id IN (SELECT batch_id FROM ok)),
r AS (SELECT DISTINCT * EXCLUDE (import_batch_id) FROM refund_info WHERE import_batch_id IN (SELECT batch_id FROM ok)),
sp AS (SELECT order_id, sum(payment_amount) AS paid, min(paid_at) AS first_paid_at FROM p
       WHERE lower(trim(coalesce(payment_status, ''))) IN ('success', 'paid', '支付成功', '已支付') GROUP BY order_id),
sr AS (SELECT order_id, sum(refund_amount) AS refunded FROM r
       WHERE lower(trim(coalesce(refund_status, ''))) IN ('success', 'refunded', '退款成功', '已退款') GROUP BY order_id),
f AS (SELECT order_id, trim(user_id) AS uid, order_time, coalesce(paid, 0) AS paid, coalesce(refunded, 0) AS refunded
      FROM o LEFT JOIN sp USING (order_id) LEFT JOIN sr USING (order_id)
      WHERE rn = 1 AND order_time >= TIMESTAMP '2025-01-01' AND order_time < TIMESTAMP '2026-07-01'),
v AS (SELECT trim(user_id) AS uid, visited_at, visit_id, channel FROM traffic_visit
      WHERE import_batch_id IN (SELECT batch_id FROM ok) AND trim(user_id) <> ''),
touched AS (SELECT f.*, v.visit_id, lower(trim(v.channel)) AS channel,
                   row_number() OVER (PARTITION BY order_id ORDER BY visited_at DESC NULLS LAST, visit_id DESC, v.channel NULLS LAST) AS nth
            FROM f LEFT JOIN v ON f.uid = v.uid AND visited_at <= order_time AND visited_at >= order_time - INTERVAL 7 DAY),
names AS (SELECT unnest(['自然搜索', '推荐', '付费投放', '直播', '短视频', '活动流量', 'other', 'none']) AS channel),
labelled AS (SELECT paid, refunded, CASE WHEN visit_id IS NULL THEN 'none'
             WHEN channel IN ('自然搜索', '推荐', '付费投放', '直播', '短视频', '活动流量') THEN channel ELSE 'other' END AS channel
             FROM touched WHERE nth = 1)
SELECT channel, count(paid) AS orders, coalesce(sum(paid), 0)::DECIMAL(38,2) AS paid,
       coalesce(sum(refunded), 0)::DECIMAL(38,2) AS refunded
FROM names LEFT JOIN labelled USING (channel) GROUP BY channel
