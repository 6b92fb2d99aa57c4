WITH pending AS (SELECT id, date_order FROM sale_order WHERE state = 'done' AND x_marginality IS NULL),
lines AS (SELECT l.id AS line_id, l.product_id, p.date_order FROM sale_order_line l JOIN pending p ON l.order_id = p.id
          WHERE l.product_id IS NOT NULL),
m AS (SELECT l.line_id, b.price_unit, b.id AS purchase_line_id,
        row_number() OVER (PARTITION BY l.line_id ORDER BY b.write_date DESC, b.id DESC) AS rn
      FROM lines l LEFT JOIN purchase_order_line b
        ON b.product_id = l.product_id AND b.write_date <= l.date_order AND b.price_unit > 0 AND b.product_uom_qty > 0)
SELECT line_id, price_unit, purchase_line_id FROM m WHERE rn = 1
