-- One committed order row per order id: smallest batch, then time, amount, channel, status (nulls last).
WITH c AS (SELECT * FROM order_info WHERE import_batch_id IN (SELECT batch_id FROM import_batch WHERE status = 'completed')),
r AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY import_batch_id, order_time,
        order_amount NULLS LAST, channel NULLS LAST, order_status NULLS LAST, user_id NULLS LAST) AS rn FROM c)
SELECT order_id, user_id, order_time, channel, order_status, order_amount, import_batch_id FROM r WHERE rn = 1
