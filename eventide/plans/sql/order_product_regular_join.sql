WITH so AS (SELECT DISTINCT ON (order_id) * FROM shop_orders), pv AS (SELECT DISTINCT product_id, version_time, name, category, active FROM product_versions),
cur AS (SELECT product_id, arg_max(struct_pack(name := name, category := category, active := active), version_time) AS v FROM pv GROUP BY 1)
SELECT so.order_id, so.product_id, cur.v.name AS name, cur.v.category AS category, cur.v.active AS active FROM so LEFT JOIN cur USING (product_id)
