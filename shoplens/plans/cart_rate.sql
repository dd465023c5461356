-- Share of unique visitors of [2026-03-01, 2026-04-01) who added something to the cart.
WITH ok AS (SELECT batch_id FROM import_batch WHERE status = 'completed'),
v AS (SELECT DISTINCT * EXCLUDE (import_batch_id) FROM traffic_visit WHERE import_batch_id IN (SELECT batch_id FROM ok)),
b AS (SELECT DISTINCT * EXCLUDE (import_batch_id) FROM behavior_info WHERE import_batch_id IN (SELECT batch_id FROM ok)),
pv AS (SELECT nullif(trim(visit_id), '') AS vid,
              coalesce('user:' || nullif(trim(user_id), ''), 'device:' || nullif(trim(device_id), '')) AS key
       FROM v WHERE visited_at >= TIMESTAMP '2026-03-01' AND visited_at < TIMESTAMP '2026-04-01'),
keys AS (SELECT DISTINCT key FROM pv WHERE key IS NOT NULL),
ev AS (SELECT nullif(trim(user_id), '') AS uid, nullif(trim(visit_id), '') AS vid FROM b
       WHERE occurred_at >= TIMESTAMP '2026-03-01' AND occurred_at < TIMESTAMP '2026-04-01'
         AND lower(trim(event_type)) IN ('add_to_cart', '加购')),
carted AS (
  SELECT 'user:' || uid AS key FROM ev WHERE uid IS NOT NULL AND 'user:' || uid IN (SELECT key FROM keys)
  UNION
  SELECT pv.key FROM ev JOIN pv ON ev.vid = pv.vid WHERE ev.uid IS NULL AND pv.key IS NOT NULL),
c AS (SELECT (SELECT count(DISTINCT key) FROM carted) AS n, (SELECT count(*) FROM keys) AS uv)
SELECT 'cart_rate' AS metric, CASE WHEN uv > 0 THEN round(n / uv, 4) END::DECIMAL(38,4) AS value,
       uv > 0 AS available, CASE WHEN uv = 0 THEN 'zero_denominator' END AS reason FROM c
