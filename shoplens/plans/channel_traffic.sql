-- Unique visitors and page views of each reporting channel in [2026-03-01, 2026-04-01).
WITH v AS (
  SELECT DISTINCT * EXCLUDE (import_batch_id) FROM traffic_visit
  WHERE import_batch_id IN (SELECT batch_id FROM import_batch WHERE status = 'completed')),
pv AS (SELECT lower(trim(coalesce(channel, ''))) AS channel,
              coalesce('user:' || nullif(trim(user_id), ''), 'device:' || nullif(trim(device_id), '')) AS key
       FROM v WHERE visited_at >= TIMESTAMP '2026-03-01' AND visited_at < TIMESTAMP '2026-04-01'),
ch AS (SELECT * FROM (VALUES ('自然搜索'), ('推荐'), ('付费投放'), ('直播'), ('短视频'), ('活动流量')) t(channel))
SELECT ch.channel, count(DISTINCT pv.key)::BIGINT AS uv, count(pv.channel)::BIGINT AS pv
FROM ch LEFT JOIN pv USING (channel) GROUP BY ch.channel
