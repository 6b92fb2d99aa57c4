WITH pending AS (SELECT id, x_marketplace_name AS mk FROM sale_order WHERE state = 'done' AND x_marginality IS NULL),
amazon AS (SELECT x_name, x_fee_fba FROM x_marketplace_sku WHERE channel = 'amazon'
           QUALIFY row_number() OVER (PARTITION BY x_name ORDER BY id) = 1)
SELECT l.id AS line_id, l.order_id,
       CAST(CASE WHEN p.mk IN ('Amazon US FBA', 'Amazon CA FBA') THEN coalesce(a.x_fee_fba, 0) ELSE 0 END AS DECIMAL(18,2)) AS fba_fee
FROM sale_order_line l JOIN pending p ON l.order_id = p.id
LEFT JOIN amazon a ON a.x_name = l.x_order_sku
