WITH variants AS (SELECT v AS product_id, min(id) AS product_tmpl_id
             FROM (SELECT id, unnest(product_variant_ids) AS v FROM product_template) WHERE v IS NOT NULL GROUP BY v),
vt AS (SELECT v.product_id, t.weight, t.x_chemical, t.x_length, t.x_width, t.x_height
       FROM variants v JOIN product_template t ON t.id = v.product_tmpl_id),
o AS (SELECT id AS order_id, x_shipping_method AS level, partner_id FROM sale_order
      WHERE x_shipping_method IN ('Standard', 'SecondDay', 'Expedited')),
agg AS (SELECT l.order_id, sum(l.price_total) AS total,
          coalesce(sum(CASE WHEN l.is_delivery IS NOT TRUE THEN coalesce(vt.weight, 0) * l.product_uom_qty END), 0) AS pounds,
          coalesce(bool_or(coalesce(vt.x_chemical, false)), false) AS chemical
        FROM sale_order_line l LEFT JOIN vt ON vt.product_id = l.product_id
        WHERE l.order_id IN (SELECT order_id FROM o) GROUP BY l.order_id),
f AS (SELECT o.order_id, o.level, coalesce(a.total, 0) AS total, coalesce(a.chemical, false) AS chemical,
        coalesce(a.pounds, 0) * 16 >= 15 AS heavy, coalesce(contains(p.street, 'PO BOX'), false) AS box,
        coalesce(s.code IN ('PA', 'TN', 'SD', 'IN', 'IL', 'KS', 'IA', 'KY', 'MI', 'MN', 'MO', 'NE', 'WI', 'WV', 'OH')
                 AND s.country_id = 233, false) AS sd,
        coalesce(s.code IN ('SD', 'IN', 'IL', 'KS', 'IA', 'MI', 'MN', 'MO', 'NE', 'WI', 'ND', 'OH')
                 AND s.country_id = 233, false) AS ex
      FROM o LEFT JOIN agg a USING (order_id) LEFT JOIN res_partner p ON p.id = o.partner_id
      LEFT JOIN res_country_state s ON s.id = p.state_id),
svc AS (
  SELECT order_id, total, 1 AS rank, 'UPS Ground' AS service, NULL::DECIMAL(18,2) AS thr FROM f WHERE level = 'Standard' AND chemical
  UNION ALL SELECT order_id, total, 1, 'USPS First Class Mail', 200 FROM f WHERE level = 'Standard' AND NOT chemical AND NOT heavy
  UNION ALL SELECT order_id, total, 1, 'UPS Ground', 200 FROM f WHERE level = 'Standard' AND NOT chemical AND heavy AND NOT box
  UNION ALL SELECT order_id, total, 2, 'USPS Priority Mail', 200 FROM f WHERE level = 'Standard' AND NOT chemical AND heavy AND NOT box
  UNION ALL SELECT order_id, total, 1, 'USPS Priority Mail', 200 FROM f WHERE level = 'Standard' AND NOT chemical AND heavy AND box
  UNION ALL SELECT order_id, total, 1, 'UPS Ground', 300 FROM f WHERE level = 'SecondDay' AND sd
  UNION ALL SELECT order_id, total, 1, 'UPS 2nd Day Air®', 200 FROM f WHERE level = 'SecondDay' AND NOT sd
  UNION ALL SELECT order_id, total, 1, 'UPS Ground', 200 FROM f WHERE level = 'Expedited' AND ex
  UNION ALL SELECT order_id, total, 1, 'UPS 2nd Day Air®', 200 FROM f WHERE level = 'Expedited' AND NOT ex AND NOT chemical
  UNION ALL SELECT order_id, total, 1, 'Fedex 2nd Day', 200 FROM f WHERE level = 'Expedited' AND NOT ex AND chemical),
cands AS (SELECT order_id, CAST(rank AS INTEGER) AS rank,
            'Amazon ' || service || CASE WHEN thr IS NOT NULL AND total >= thr THEN ' Signature Required' ELSE '' END AS delivery_name
          FROM svc),
rate AS (SELECT c.order_id, d.id AS quote_id, d.delivery_name, d.delivery_price FROM delivery_prices d
         JOIN (SELECT DISTINCT order_id, delivery_name FROM cands) c ON c.order_id = d.sale_id AND c.delivery_name = d.delivery_name
         WHERE d.delivery_price > 0
         QUALIFY row_number() OVER (PARTITION BY c.order_id ORDER BY d.delivery_price, d.id) = 1)
SELECT * FROM rate
