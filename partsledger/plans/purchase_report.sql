WITH cands AS (
  SELECT id AS product_tmpl_id, default_code, x_brand_short, x_part_number, purchased_product_qty,
    list_min(product_variant_ids) AS product_id, list_filter(orderpoints, lambda x: x.active = true) AS act
  FROM product_template
  WHERE active = true AND company_id = 1 AND default_code IS NOT NULL AND coalesce(list_contains(route_ids, 5), false)),
stock AS (SELECT product_id, location_id, CAST(quantity - reserved_quantity AS DECIMAL(15,3)) AS available
          FROM stock_quant
          WHERE company_id = 1
            AND location_id NOT IN (1, 2, 3, 4, 5, 6, 9, 10, 11, 12, 13, 14, 15, 16, 17, 18, 19, 828, 4312, 4342)),
vendor AS (
  SELECT product_tmpl_id, p.name AS vendor_name, o.price FROM (
    SELECT *, row_number() OVER (PARTITION BY product_tmpl_id
                                 ORDER BY CASE WHEN x_vendor_status = 'primary' THEN 0 ELSE 1 END, id) AS rn
    FROM product_supplierinfo) o LEFT JOIN res_partner p ON p.id = o.name
  WHERE rn = 1),
demand AS (
  SELECT product_id,
    CAST(sum(CASE WHEN create_date >= TIMESTAMP '2024-10-01' AND create_date < TIMESTAMP '2024-11-01' THEN product_uom_qty END) AS DECIMAL(24,3)) AS m2,
    CAST(sum(CASE WHEN create_date >= TIMESTAMP '2024-11-01' AND create_date < TIMESTAMP '2024-12-01' THEN product_uom_qty END) AS DECIMAL(24,3)) AS m1,
    CAST(sum(CASE WHEN create_date >= TIMESTAMP '2024-12-01' THEN product_uom_qty END) AS DECIMAL(24,3)) AS m0
  FROM sale_order_line WHERE product_id IS NOT NULL AND create_date >= TIMESTAMP '2024-10-01' GROUP BY product_id)
SELECT coalesce(v.vendor_name, '') AS "Vendor", c.x_brand_short AS "Brand", c.default_code AS "Internal Reference",
  c.x_part_number AS "Partnumber", s.available AS "Free to use", c.purchased_product_qty AS "On Open Purchase Orders",
  coalesce(c.act[len(c.act)].product_min_qty, 0.0) AS "Minimum Quantity",
  coalesce(c.act[len(c.act)].product_max_qty, 0.0) AS "Maximum Quantity",
  coalesce(c.act[len(c.act)].qty_multiple, 0.0) AS "Qty Multiple",
  coalesce(v.price, CAST(0 AS DECIMAL(18,4))) AS "Cost of Item",
  d.m2 AS "2 months ago Sales", d.m1 AS "1 month ago Sales", d.m0 AS "Current Month sales",
  CAST(NULL AS VARCHAR) AS "Last years next months total", CAST(NULL AS VARCHAR) AS "Last years 2 months ahead sales",
  s.location_id AS "Location"
FROM cands c JOIN stock s ON s.product_id = c.product_id
LEFT JOIN vendor v ON v.product_tmpl_id = c.product_tmpl_id
LEFT JOIN demand d ON d.product_id = c.product_id
