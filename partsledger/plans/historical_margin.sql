WITH pending AS (SELECT id AS order_id, x_marketplace_name AS mk, coalesce(x_customer_delivery_paid, 0) AS paid,
                        date_order FROM sale_order WHERE state = 'done' AND x_marginality IS NULL),
lines AS (SELECT l.*, p.mk, p.paid, p.date_order FROM sale_order_line l JOIN pending p ON l.order_id = p.order_id),
amazon AS (SELECT x_name, x_fee, x_fee_fba FROM x_marketplace_sku WHERE channel = 'amazon'
           QUALIFY row_number() OVER (PARTITION BY x_name ORDER BY id) = 1),
walmart AS (SELECT x_name, x_fee FROM x_marketplace_sku WHERE channel = 'walmart' AND x_fee > 0
            QUALIFY row_number() OVER (PARTITION BY x_name ORDER BY id) = 1),
asofp AS (SELECT l.id AS line_id, b.price_unit,
           row_number() OVER (PARTITION BY l.id ORDER BY b.write_date DESC, b.id DESC) AS rn
         FROM lines l JOIN purchase_order_line b
           ON b.product_id = l.product_id AND b.write_date <= l.date_order AND b.price_unit > 0 AND b.product_uom_qty > 0),
variants AS (SELECT v AS product_id, min(id) AS product_tmpl_id
             FROM (SELECT id, unnest(product_variant_ids) AS v FROM product_template) WHERE v IS NOT NULL GROUP BY v),
min1 AS (SELECT product_tmpl_id, price FROM product_supplierinfo WHERE min_qty = 1
         QUALIFY row_number() OVER (PARTITION BY product_tmpl_id ORDER BY id) = 1),
first_offer AS (SELECT product_tmpl_id, price FROM product_supplierinfo
                QUALIFY row_number() OVER (PARTITION BY product_tmpl_id ORDER BY id) = 1),
hl AS (
  SELECT l.id AS line_id, l.order_id, l.mk, l.paid, l.is_delivery, l.product_uom_qty AS qty, l.price_total,
    coalesce(a2.price_unit, m1.price, fo.price, l.price_unit) AS cost,
    CASE WHEN l.is_delivery IS TRUE THEN 1
      WHEN l.mk IN ('Amazon US', 'Amazon CA', 'Amazon US FBA', 'Amazon FBA US', 'Amazon CA FBA', 'Amazon FBA CA')
        THEN coalesce(1 - a.x_fee * 0.01, 0.85)
      WHEN l.mk = 'Walmart US' THEN coalesce(1 - wm.x_fee * 0.01, 0.85)
      ELSE 1 END AS keep,
    CASE WHEN l.mk IN ('Amazon US FBA', 'Amazon CA FBA') THEN coalesce(a.x_fee_fba, 0) ELSE 0 END AS fee,
    l.price_total = 0 AND contains(l.name, 'Estimated Cost') AS est,
    CASE WHEN l.price_total = 0 AND contains(l.name, 'Estimated Cost')
         THEN TRY_CAST(trim(replace(CASE WHEN strpos(l.name, '$') > 0 THEN substr(l.name, strpos(l.name, '$') + 1) END, ' )', '')) AS DECIMAL(18,2))
         ELSE l.price_total END AS amount
  FROM lines l
  LEFT JOIN amazon a ON a.x_name = l.x_order_sku
  LEFT JOIN walmart wm ON wm.x_name = l.x_order_sku
  LEFT JOIN (SELECT * FROM asofp WHERE rn = 1) a2 ON a2.line_id = l.id
  LEFT JOIN variants v ON v.product_id = l.product_id
  LEFT JOIN min1 m1 ON m1.product_tmpl_id = v.product_tmpl_id
  LEFT JOIN first_offer fo ON fo.product_tmpl_id = v.product_tmpl_id),
summ AS (
  SELECT order_id, any_value(paid) AS paid,
    CASE WHEN bool_or(is_delivery IS NOT TRUE AND cost IS NULL) THEN NULL ELSE
      coalesce(sum(CASE WHEN is_delivery IS NOT TRUE THEN price_total * keep - cost * qty END), 0) END AS goods,
    coalesce(bool_or(is_delivery IS TRUE AND est AND amount IS NULL), false) AS bad_parse,
    coalesce(sum(CASE WHEN is_delivery IS TRUE THEN amount END), 0) AS delivery,
    arg_min(fee, line_id) AS f, arg_min(qty, line_id) AS q
  FROM hl GROUP BY order_id)
SELECT order_id,
  CAST(CASE WHEN delivery > 0 THEN round(goods - delivery, 2) + paid
       WHEN f <> 0 THEN round(goods, 2) - round(f * trunc(q), 2) + paid
       ELSE round(goods, 2) + paid END AS DECIMAL(18,2)) AS margin,
  CASE WHEN NOT delivery > 0 AND f = 0 THEN 'not found FBA Fee' END AS note
FROM summ WHERE NOT bad_parse
