SELECT o.id AS offer_id, o.product_tmpl_id, t.default_code, o.name AS vendor_id, o.min_qty, o.price, t.weight,
  t.weight_uom_name
FROM product_supplierinfo o JOIN product_template t ON t.id = o.product_tmpl_id WHERE t.active = true
