WITH variants AS (SELECT v AS product_id, min(id) AS product_tmpl_id
                  FROM (SELECT id, unnest(product_variant_ids) AS v FROM product_template) WHERE v IS NOT NULL GROUP BY v)
SELECT l.id AS line_id, l.order_id, o.x_marketplace_name AS marketplace, o.date_order, o.state, v.product_tmpl_id
FROM sale_order_line l JOIN sale_order o ON l.order_id = o.id LEFT JOIN variants v ON v.product_id = l.product_id
