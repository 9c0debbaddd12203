WITH so AS (SELECT DISTINCT ON (order_id) * FROM shop_orders), pv AS (SELECT DISTINCT product_id, version_time, category, price, active FROM product_versions),
m AS (SELECT so.order_id, so.product_id, so.quantity, (SELECT arg_max(struct_pack(version_time := version_time, category := category, price := price, active := active), version_time)
  FROM pv WHERE pv.product_id = so.product_id AND pv.version_time <= so.event_time) AS v FROM so)
SELECT order_id, product_id, v.version_time AS version_time, lower(trim(v.category)) AS category, v.price AS price, quantity * v.price AS total
FROM m WHERE v IS NOT NULL AND v.active
