-- Visit channel values of [2026-03-01, 2026-04-01) outside the six reporting channels.
WITH v AS (
  SELECT DISTINCT * EXCLUDE (import_batch_id) FROM traffic_visit
  WHERE import_batch_id IN (SELECT batch_id FROM import_batch WHERE status = 'completed'))
SELECT coalesce(nullif(trim(channel), ''), '<missing>') AS value, count(*)::BIGINT AS visits
FROM v WHERE visited_at >= TIMESTAMP '2026-03-01' AND visited_at < TIMESTAMP '2026-04-01'
  AND lower(trim(coalesce(channel, ''))) NOT IN ('自然搜索', '推荐', '付费投放', '直播', '短视频', '活动流量')
GROUP BY 1
