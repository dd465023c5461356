-- Customers by the month of their first payment, and how many pay again in each later month.
WITH ok AS (SELECT batch_id FROM import_batch WHERE status = 'completed'),
o AS (SELECT trim(order_id) AS oid, trim(user_id) AS uid,
             row_number() OVER (PARTITION BY trim(order_id) ORDER BY order_time DESC, trim(user_id) DESC) AS rn
      FROM order_info WHERE import_batch_id IN (SELECT batch_id FROM ok)),
a AS (SELECT DISTINCT uid, date_trunc('month', paid_at)::DATE AS month
      FROM payment_info JOIN o ON trim(order_id) = oid AND rn = 1 AND uid <> ''
      WHERE import_batch_id IN (SELECT batch_id FROM ok)
        AND lower(trim(coalesce(payment_status, ''))) IN ('success', 'paid', '支付成功', '已支付')),
f AS (SELECT uid, min(month) AS cohort FROM a GROUP BY uid),
s AS (SELECT cohort, count(*) AS cohort_size FROM f GROUP BY cohort),
c AS (SELECT cohort, date_diff('month', cohort, month)::INT AS month_offset, count(*) AS customers
      FROM a JOIN f USING (uid) GROUP BY ALL)
SELECT cohort, month_offset, customers, cohort_size,
       round(customers::DECIMAL(18,0) / cohort_size, 4)::DECIMAL(38,4) AS share
FROM c JOIN s USING (cohort)
