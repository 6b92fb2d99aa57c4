SELECT t.id AS product_tmpl_id, l.id AS listing_id, l.x_name AS listing_sku
FROM product_template t
LEFT JOIN x_marketplace_sku l ON t.default_code <> '' AND contains(l.x_name, t.default_code)
WHERE t.default_code IS NOT NULL
