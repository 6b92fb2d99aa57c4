WITH first AS (SELECT id AS product_tmpl_id, list_min(product_variant_ids) AS pid FROM product_template),
variants AS (SELECT id AS product_tmpl_id, unnest(product_variant_ids) AS product_id FROM product_template),
free AS (SELECT product_id, sum(quantity) - sum(reserved_quantity) AS free FROM stock_quant
         WHERE company_id = 1 AND location_id NOT IN (1, 2, 3, 4, 5, 6, 9, 10, 11, 12, 13, 14, 15, 16, 17, 18, 19, 828, 4312)
         GROUP BY product_id),
last AS (SELECT v.product_tmpl_id, max(l.create_date) AS last_sale
         FROM sale_order_line l JOIN variants v ON v.product_id = l.product_id
         WHERE l.create_date < TIMESTAMP '2024-12-20' GROUP BY v.product_tmpl_id)
SELECT f1.product_tmpl_id, CAST(fr.free AS DECIMAL(24,3)) AS free, ls.last_sale
FROM first f1 JOIN free fr ON fr.product_id = f1.pid LEFT JOIN last ls USING (product_tmpl_id)
WHERE fr.free > 0 AND (ls.last_sale IS NULL OR ls.last_sale < TIMESTAMP '2024-12-20' - INTERVAL 90 DAY)
