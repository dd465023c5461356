-- Cost, impressions and clicks of each reporting channel's ads in [2026-03-01, 2026-04-01).
WITH a AS (
  SELECT DISTINCT * EXCLUDE (import_batch_id) FROM ads_info
  WHERE import_batch_id IN (SELECT batch_id FROM import_batch WHERE status = 'completed')),
pa AS (SELECT lower(trim(coalesce(channel, ''))) AS channel, cost, impressions, clicks FROM a
       WHERE ad_date >= TIMESTAMP '2026-03-01' AND ad_date < TIMESTAMP '2026-04-01'),
ch AS (SELECT * FROM (VALUES ('自然搜索'), ('推荐'), ('付费投放'), ('直播'), ('短视频'), ('活动流量')) t(channel))
SELECT ch.channel, coalesce(sum(cost), 0)::DECIMAL(38,2) AS cost, coalesce(sum(impressions), 0)::BIGINT AS impressions,
       coalesce(sum(clicks), 0)::BIGINT AS clicks
FROM ch LEFT JOIN pa USING (channel) GROUP BY ch.channel
