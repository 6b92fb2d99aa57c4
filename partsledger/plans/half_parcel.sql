WITH variants AS (SELECT v AS product_id, min(id) AS product_tmpl_id
             FROM (SELECT id, unnest(product_variant_ids) AS v FROM product_template) WHERE v IS NOT NULL GROUP BY v),
vt AS (SELECT v.product_id, t.weight, t.x_chemical, t.x_length, t.x_width, t.x_height
       FROM variants v JOIN product_template t ON t.id = v.product_tmpl_id),
quoted AS (SELECT DISTINCT sale_id AS order_id FROM delivery_prices),
g AS (SELECT l.order_id, l.product_uom_qty AS q, vt.* FROM sale_order_line l LEFT JOIN vt ON vt.product_id = l.product_id
      WHERE l.is_delivery IS NOT TRUE AND l.order_id IN (SELECT order_id FROM quoted)),
ga AS (SELECT order_id, count(*) AS n, min(q) AS q1, bool_or(weight IS NULL OR weight <= 0) AS bad,
         max(coalesce(x_length, 0)) AS length, max(CASE WHEN x_height IS NOT NULL THEN x_width END) AS width,
         sum(coalesce(x_height, 0)) AS height, sum(weight * ceil(q / 2)) AS weight FROM g GROUP BY order_id),
half AS (SELECT ga.order_id, NOT (bad OR (n = 1 AND q1 = 1)) AS can_halve,
           CAST(CASE WHEN NOT (bad OR (n = 1 AND q1 = 1)) THEN length END AS DECIMAL(14,3)) AS length,
           CAST(CASE WHEN NOT (bad OR (n = 1 AND q1 = 1)) THEN width END AS DECIMAL(14,3)) AS width,
           CAST(CASE WHEN NOT (bad OR (n = 1 AND q1 = 1)) THEN height END AS DECIMAL(24,3)) AS height,
           CAST(CASE WHEN NOT (bad OR (n = 1 AND q1 = 1)) THEN weight END AS DECIMAL(24,3)) AS weight,
           s.code AS state_code, p.zip, CASE WHEN p.country_id = 233 THEN 'US' ELSE 'CA' END AS country
         FROM ga JOIN sale_order so ON so.id = ga.order_id LEFT JOIN res_partner p ON p.id = so.partner_id
         LEFT JOIN res_country_state s ON s.id = p.state_id)
SELECT * FROM half
