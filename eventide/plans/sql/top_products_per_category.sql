WITH so AS (SELECT DISTINCT ON (order_id) * FROM shop_orders), pv AS (SELECT DISTINCT product_id, version_time, category FROM product_versions),
cur AS (SELECT product_id, lower(trim(arg_max(category, version_time))) AS category FROM pv GROUP BY 1),
c AS (SELECT product_id, count(*) AS orders FROM so GROUP BY 1),
r AS (SELECT cur.category, c.product_id, c.orders,
             row_number() OVER (PARTITION BY cur.category ORDER BY c.orders DESC, c.product_id) AS rank
      FROM c JOIN cur USING (product_id))
SELECT category, CAST(rank AS INTEGER) AS rank, product_id, orders FROM r WHERE rank <= 5
