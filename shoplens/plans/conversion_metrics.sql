-- Order, payment and overall conversion of [2026-03-01, 2026-04-01).
WITH ok AS (SELECT batch_id FROM import_batch WHERE status = 'completed'),
v AS (SELECT DISTINCT * EXCLUDE (import_batch_id) FROM traffic_visit WHERE import_batch_id IN (SELECT batch_id FROM ok)),
o AS (SELECT DISTINCT * EXCLUDE (import_batch_id) FROM order_info WHERE import_batch_id IN (SELECT batch_id FROM ok)),
p AS (SELECT DISTINCT * EXCLUDE (import_batch_id) FROM payment_info WHERE import_batch_id IN (SELECT batch_id FROM ok)),
uv AS (SELECT count(DISTINCT coalesce('user:' || nullif(trim(user_id), ''), 'device:' || nullif(trim(device_id), ''))) AS n FROM v
       WHERE visited_at >= TIMESTAMP '2026-03-01' AND visited_at < TIMESTAMP '2026-04-01'),
ordering AS (SELECT count(DISTINCT nullif(trim(user_id), '')) AS n FROM o
             WHERE order_time >= TIMESTAMP '2026-03-01' AND order_time < TIMESTAMP '2026-04-01'),
owners AS (SELECT nullif(trim(order_id), '') AS oid, arg_max(nullif(trim(user_id), ''), (order_time, nullif(trim(user_id), ''))) AS uid
           FROM o WHERE order_time >= TIMESTAMP '2026-03-01' - INTERVAL 365 DAY AND order_time < TIMESTAMP '2026-04-01'
           GROUP BY 1),
paying AS (SELECT count(DISTINCT owners.uid) AS n FROM p JOIN owners ON nullif(trim(p.order_id), '') = owners.oid
           WHERE paid_at >= TIMESTAMP '2026-03-01' AND paid_at < TIMESTAMP '2026-04-01'
             AND lower(trim(coalesce(payment_status, ''))) IN ('success', 'paid', '支付成功', '已支付')),
c AS (SELECT uv.n AS uv, ordering.n AS ordering, paying.n AS paying FROM uv, ordering, paying)
SELECT m.metric, m.value::DECIMAL(38,4) AS value, m.value IS NOT NULL AS available,
       CASE WHEN m.value IS NULL THEN 'zero_denominator' END AS reason
FROM c, LATERAL (VALUES
  ('order_conversion', CASE WHEN uv > 0 THEN round(ordering / uv, 4) END),
  ('payment_conversion', CASE WHEN ordering > 0 THEN round(paying / ordering, 4) END),
  ('overall_conversion', CASE WHEN uv > 0 THEN round(paying / uv, 4) END)) m(metric, value)
