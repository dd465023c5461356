-- Payments of [2026-03-01, 2026-04-01) by status class, with the unknown values listed.
WITH p AS (
  SELECT DISTINCT * EXCLUDE (import_batch_id) FROM payment_info
  WHERE import_batch_id IN (SELECT batch_id FROM import_batch WHERE status = 'completed')),
s AS (SELECT lower(trim(coalesce(payment_status, ''))) AS v FROM p
      WHERE paid_at >= TIMESTAMP '2026-03-01' AND paid_at < TIMESTAMP '2026-04-01'),
l AS (SELECT CASE WHEN v IN ('success', 'paid', '支付成功', '已支付') THEN 'success'
                  WHEN v IN ('failed', 'failure', 'unpaid', 'cancelled', 'canceled', '支付失败', '未支付', '已取消', '取消') THEN 'failure'
                  ELSE 'unknown' END AS label,
             CASE WHEN v = '' THEN '<missing>' ELSE v END AS value FROM s),
labels AS (SELECT * FROM (VALUES ('success'), ('failure'), ('unknown')) t(label))
SELECT labels.label, count(l.label)::BIGINT AS row_count,
       CASE WHEN labels.label = 'unknown'
            THEN coalesce(array_to_string(list_sort(list_distinct(list(l.value))), ','), '') END AS unknown_values
FROM labels LEFT JOIN l USING (label) GROUP BY labels.label
