-- Raw order channels of all stored rows, their import channel name and row counts.
SELECT channel AS raw_channel,
       CASE lower(trim(channel))
         WHEN '自然搜索' THEN '自然搜索' WHEN 'seo' THEN '自然搜索' WHEN '搜索引擎' THEN '自然搜索'
         WHEN '广告投放' THEN '付费广告' WHEN '付费广告' THEN '付费广告' WHEN 'sem' THEN '付费广告'
         WHEN '社交媒体' THEN '社交媒体' WHEN 'social' THEN '社交媒体'
         WHEN '直接访问' THEN '直接访问' WHEN 'direct' THEN '直接访问'
         ELSE '未知' END AS channel,
       count(*)::BIGINT AS row_count
FROM order_info GROUP BY channel
