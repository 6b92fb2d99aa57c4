WITH ops AS (
  SELECT id AS product_tmpl_id, list_min(product_variant_ids) AS pid,
    list_filter(orderpoints, lambda x: x.active = true) AS act FROM product_template),
r AS (SELECT product_tmpl_id, pid, act[len(act)] AS op FROM ops WHERE len(act) > 0),
free AS (SELECT product_id, sum(quantity) - sum(reserved_quantity) AS free FROM stock_quant
         WHERE company_id = 1 AND location_id NOT IN (1, 2, 3, 4, 5, 6, 9, 10, 11, 12, 13, 14, 15, 16, 17, 18, 19, 828, 4312)
         GROUP BY product_id)
SELECT r.product_tmpl_id, CAST(coalesce(f.free, 0) AS DECIMAL(24,3)) AS free,
  r.op.product_min_qty AS product_min_qty, r.op.product_max_qty AS product_max_qty, r.op.qty_multiple AS qty_multiple
FROM r LEFT JOIN free f ON f.product_id = r.pid
WHERE coalesce(f.free, 0) < r.op.product_min_qty
