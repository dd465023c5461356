-- Repeat-purchase rate and new-customer share of [2026-03-01, 2026-04-01) with 365 days of history.
WITH ok AS (SELECT batch_id FROM import_batch WHERE status = 'completed'),
o AS (SELECT DISTINCT * EXCLUDE (import_batch_id) FROM order_info WHERE import_batch_id IN (SELECT batch_id FROM ok)),
p AS (SELECT DISTINCT * EXCLUDE (import_batch_id) FROM payment_info WHERE import_batch_id IN (SELECT batch_id FROM ok)),
owners AS (SELECT nullif(trim(order_id), '') AS oid, arg_max(nullif(trim(user_id), ''), (order_time, nullif(trim(user_id), ''))) AS uid
           FROM o WHERE order_time >= TIMESTAMP '2026-03-01' - INTERVAL 365 DAY AND order_time < TIMESTAMP '2026-04-01'
           GROUP BY 1),
pu AS (SELECT owners.uid, p.paid_at, lower(trim(coalesce(payment_status, ''))) AS s
       FROM p JOIN owners ON nullif(trim(p.order_id), '') = owners.oid
       WHERE owners.uid IS NOT NULL AND paid_at >= TIMESTAMP '2026-03-01' - INTERVAL 365 DAY AND paid_at < TIMESTAMP '2026-04-01'),
buyers AS (SELECT DISTINCT uid FROM pu WHERE paid_at >= TIMESTAMP '2026-03-01' AND s IN ('success', 'paid', '支付成功', '已支付')),
old AS (SELECT DISTINCT uid FROM pu WHERE paid_at < TIMESTAMP '2026-03-01' AND s IN ('success', 'paid', '支付成功', '已支付')),
unc AS (SELECT DISTINCT uid FROM pu WHERE paid_at < TIMESTAMP '2026-03-01'
        AND s NOT IN ('success', 'paid', '支付成功', '已支付', 'failed', 'failure', 'unpaid', 'cancelled', 'canceled', '支付失败', '未支付', '已取消', '取消')),
c AS (SELECT (SELECT count(*) FROM buyers) AS n,
             (SELECT count(*) FROM buyers WHERE uid IN (SELECT uid FROM old)) AS rep,
             (SELECT count(*) FROM buyers WHERE uid NOT IN (SELECT uid FROM old) AND uid NOT IN (SELECT uid FROM unc)) AS new)
SELECT m.metric, m.value::DECIMAL(38,4) AS value, m.value IS NOT NULL AS available,
       CASE WHEN m.value IS NULL THEN 'zero_denominator' END AS reason
FROM c, LATERAL (VALUES ('repeat_rate', CASE WHEN n > 0 THEN round(rep / n, 4) END),
                        ('new_customer_share', CASE WHEN n > 0 THEN round(new / n, 4) END)) m(metric, value)
