WITH pending AS (SELECT id FROM sale_order WHERE state = 'done' AND x_marginality IS NULL)
SELECT p.id AS order_id FROM pending p
WHERE EXISTS (SELECT 1 FROM sale_order_line l WHERE l.order_id = p.id
              AND (l.route_id = 6 OR (l.price_unit = 1.00 AND l.x_unit_cost_stock > 0)))
