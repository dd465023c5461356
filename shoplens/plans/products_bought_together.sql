-- Pairs of products within paid orders, and how much more often than by chance they are bought together.
WITH ok AS (SELECT batch_id FROM import_batch WHERE status = 'completed'),
paid AS (SELECT order_id FROM payment_info WHERE import_batch_id IN (SELECT batch_id FROM ok)
         AND lower(trim(coalesce(payment_status, ''))) IN ('success', 'paid', '支付成功', '已支付')),
l AS (SELECT DISTINCT order_id, product_id FROM order_item
      WHERE import_batch_id IN (SELECT batch_id FROM ok) AND order_id IN (SELECT order_id FROM paid)),
n AS (SELECT product_id, count(*) AS n FROM l GROUP BY product_id),
t AS (SELECT count(DISTINCT order_id) AS baskets FROM l),
pairs AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders
          FROM l a JOIN l b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY ALL)
SELECT product_a, product_b, orders, na.n AS orders_a, nb.n AS orders_b,
       (((20000::HUGEINT * orders * baskets + na.n * nb.n) // (2 * na.n * nb.n))::DECIMAL(30,0) * 0.0001)::DECIMAL(38,4) AS lift
FROM pairs JOIN n na ON na.product_id = product_a JOIN n nb ON nb.product_id = product_b, t
