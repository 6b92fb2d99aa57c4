WITH pending AS (SELECT id, date_order FROM sale_order WHERE state = 'done' AND x_marginality IS NULL),
lines AS (SELECT l.id AS line_id, l.product_id, l.price_unit AS own, p.date_order
          FROM sale_order_line l JOIN pending p ON l.order_id = p.id),
asofp AS (SELECT l.line_id, b.price_unit,
           row_number() OVER (PARTITION BY l.line_id ORDER BY b.write_date DESC, b.id DESC) AS rn
         FROM lines l JOIN purchase_order_line b
           ON b.product_id = l.product_id AND b.write_date <= l.date_order AND b.price_unit > 0 AND b.product_uom_qty > 0),
variants AS (SELECT v AS product_id, min(id) AS product_tmpl_id FROM (SELECT id, unnest(product_variant_ids) AS v FROM product_template)
             WHERE v IS NOT NULL GROUP BY v),
min1 AS (SELECT product_tmpl_id, price FROM product_supplierinfo WHERE min_qty = 1
         QUALIFY row_number() OVER (PARTITION BY product_tmpl_id ORDER BY id) = 1),
first_offer AS (SELECT product_tmpl_id, price FROM product_supplierinfo
                QUALIFY row_number() OVER (PARTITION BY product_tmpl_id ORDER BY id) = 1)
SELECT l.line_id,
  CAST(coalesce(a.price_unit, m1.price, fo.price, l.own) AS DECIMAL(18,4)) AS unit_cost,
  CASE WHEN a.price_unit IS NOT NULL THEN 'purchase' WHEN m1.price IS NOT NULL THEN 'offer_min1'
       WHEN fo.price IS NOT NULL THEN 'offer' ELSE 'own_price' END AS source
FROM lines l LEFT JOIN (SELECT * FROM asofp WHERE rn = 1) a USING (line_id)
LEFT JOIN variants v ON v.product_id = l.product_id
LEFT JOIN min1 m1 ON m1.product_tmpl_id = v.product_tmpl_id
LEFT JOIN first_offer fo ON fo.product_tmpl_id = v.product_tmpl_id
