SELECT id AS product_tmpl_id, default_code, x_brand_short, x_part_number, purchased_product_qty,
  list_min(product_variant_ids) AS product_id
FROM product_template
WHERE active = true AND company_id = 1 AND default_code IS NOT NULL AND coalesce(list_contains(route_ids, 5), false)
