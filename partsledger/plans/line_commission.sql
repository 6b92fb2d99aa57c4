WITH pending AS (SELECT id, x_marketplace_name AS mk FROM sale_order WHERE state = 'done' AND x_marginality IS NULL),
amazon AS (SELECT x_name, x_fee FROM x_marketplace_sku WHERE channel = 'amazon'
           QUALIFY row_number() OVER (PARTITION BY x_name ORDER BY id) = 1),
walmart AS (SELECT x_name, x_fee FROM x_marketplace_sku WHERE channel = 'walmart' AND x_fee > 0
            QUALIFY row_number() OVER (PARTITION BY x_name ORDER BY id) = 1),
k AS (
  SELECT l.id AS line_id, l.order_id, l.price_total,
    CAST(CASE
      WHEN l.is_delivery IS TRUE THEN 1
      WHEN p.mk IN ('Amazon US', 'Amazon CA', 'Amazon US FBA', 'Amazon FBA US', 'Amazon CA FBA', 'Amazon FBA CA')
        THEN coalesce(1 - a.x_fee * 0.01, 0.85)
      WHEN p.mk = 'Walmart US' THEN coalesce(1 - w.x_fee * 0.01, 0.85)
      WHEN p.mk = 'Shopify US' THEN 1
      WHEN p.mk IN ('Ebay US', 'Ebay CA') THEN 0.88
      ELSE 1 END AS DECIMAL(9,6)) AS keep
  FROM sale_order_line l JOIN pending p ON l.order_id = p.id
  LEFT JOIN amazon a ON a.x_name = l.x_order_sku
  LEFT JOIN walmart w ON w.x_name = l.x_order_sku)
SELECT line_id, order_id, keep, CAST(price_total * keep AS DECIMAL(28,8)) AS net FROM k
