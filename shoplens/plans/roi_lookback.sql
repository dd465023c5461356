-- Seven-day attributed return on the ad spend of [2026-03-01, 2026-04-01).
WITH ok AS (SELECT batch_id FROM import_batch WHERE status = 'completed'),
a AS (SELECT DISTINCT * EXCLUDE (import_batch_id) FROM ads_info WHERE import_batch_id IN (SELECT batch_id FROM ok)),
t AS (SELECT DISTINCT * EXCLUDE (import_batch_id) FROM ad_attribution WHERE import_batch_id IN (SELECT batch_id FROM ok)),
pa AS (SELECT * FROM a WHERE ad_date >= TIMESTAMP '2026-03-01' AND ad_date < TIMESTAMP '2026-04-01'),
hit AS (SELECT t.attribution_amount FROM t
        WHERE coalesce(nullif(lower(trim(coalesce(attribution_type, ''))), ''), 'direct') IN ('direct', 'indirect')
          AND EXISTS (SELECT 1 FROM pa WHERE pa.ad_id = t.ad_id
                      AND CAST(pa.ad_date AS DATE)::TIMESTAMP <= t.attributed_at
                      AND t.attributed_at < CAST(pa.ad_date AS DATE)::TIMESTAMP + INTERVAL 8 DAY)),
c AS (SELECT (SELECT coalesce(sum(cost), 0) FROM pa) AS cost, (SELECT coalesce(sum(attribution_amount), 0) FROM hit) AS amount)
SELECT 'roi_7d' AS metric, CASE WHEN cost > 0 THEN round(amount::DOUBLE / cost, 4) END::DECIMAL(38,4) AS value,
       cost > 0 AS available, CASE WHEN cost = 0 THEN 'zero_denominator' END AS reason FROM c
