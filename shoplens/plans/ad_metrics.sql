-- Spend, CTR, CPM, CPC and direct / indirect ROI of [2026-03-01, 2026-04-01).
WITH ok AS (SELECT batch_id FROM import_batch WHERE status = 'completed'),
a AS (SELECT DISTINCT * EXCLUDE (import_batch_id) FROM ads_info WHERE import_batch_id IN (SELECT batch_id FROM ok)),
t AS (SELECT DISTINCT * EXCLUDE (import_batch_id) FROM ad_attribution WHERE import_batch_id IN (SELECT batch_id FROM ok)),
pa AS (SELECT * FROM a WHERE ad_date >= TIMESTAMP '2026-03-01' AND ad_date < TIMESTAMP '2026-04-01'),
pt AS (SELECT attribution_amount, coalesce(nullif(lower(trim(coalesce(attribution_type, ''))), ''), 'direct') AS typ FROM t
       WHERE attributed_at >= TIMESTAMP '2026-03-01' AND attributed_at < TIMESTAMP '2026-04-01'
         AND ad_id IN (SELECT ad_id FROM pa)),
c AS (SELECT (SELECT coalesce(sum(cost), 0) FROM pa) AS cost, (SELECT coalesce(sum(impressions), 0) FROM pa) AS imp,
             (SELECT coalesce(sum(clicks), 0) FROM pa) AS clk,
             (SELECT coalesce(sum(attribution_amount) FILTER (WHERE typ = 'direct'), 0) FROM pt) AS direct,
             (SELECT coalesce(sum(attribution_amount) FILTER (WHERE typ = 'indirect'), 0) FROM pt) AS indirect)
SELECT m.metric, m.value::DECIMAL(38,4) AS value, m.value IS NOT NULL AS available,
       CASE WHEN m.value IS NULL THEN 'zero_denominator' END AS reason
FROM c, LATERAL (VALUES
  ('spend', round(cost, 2)::DOUBLE),
  ('ctr', CASE WHEN imp > 0 THEN round(clk / imp, 4) END),
  ('cpm', CASE WHEN imp > 0 THEN round(cost::DOUBLE * 1000 / imp, 4) END),
  ('cpc', CASE WHEN clk > 0 THEN round(cost::DOUBLE / clk, 4) END),
  ('direct_roi', CASE WHEN cost > 0 THEN round(direct::DOUBLE / cost, 4) END),
  ('indirect_roi', CASE WHEN cost > 0 THEN round(indirect::DOUBLE / cost, 4) END)) m(metric, value)
