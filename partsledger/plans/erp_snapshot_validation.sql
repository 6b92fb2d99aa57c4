WITH variants AS (SELECT DISTINCT unnest(product_variant_ids) AS k FROM product_template),
v AS (
  SELECT 'sale_order' AS table_name, NULL::BIGINT AS row_id, 'bad id' AS rule FROM sale_order WHERE id IS NULL
  UNION ALL SELECT 'sale_order', id, 'bad id' FROM sale_order GROUP BY id HAVING id IS NOT NULL AND count(*) > 1
  UNION ALL SELECT 'sale_order_line', NULL, 'bad id' FROM sale_order_line WHERE id IS NULL
  UNION ALL SELECT 'sale_order_line', id, 'bad id' FROM sale_order_line GROUP BY id HAVING id IS NOT NULL AND count(*) > 1
  UNION ALL SELECT 'res_partner', NULL, 'bad id' FROM res_partner WHERE id IS NULL
  UNION ALL SELECT 'res_partner', id, 'bad id' FROM res_partner GROUP BY id HAVING id IS NOT NULL AND count(*) > 1
  UNION ALL SELECT 'res_country_state', NULL, 'bad id' FROM res_country_state WHERE id IS NULL
  UNION ALL SELECT 'res_country_state', id, 'bad id' FROM res_country_state GROUP BY id HAVING id IS NOT NULL AND count(*) > 1
  UNION ALL SELECT 'product_template', NULL, 'bad id' FROM product_template WHERE id IS NULL
  UNION ALL SELECT 'product_template', id, 'bad id' FROM product_template GROUP BY id HAVING id IS NOT NULL AND count(*) > 1
  UNION ALL SELECT 'product_supplierinfo', NULL, 'bad id' FROM product_supplierinfo WHERE id IS NULL
  UNION ALL SELECT 'product_supplierinfo', id, 'bad id' FROM product_supplierinfo GROUP BY id HAVING id IS NOT NULL AND count(*) > 1
  UNION ALL SELECT 'purchase_order_line', NULL, 'bad id' FROM purchase_order_line WHERE id IS NULL
  UNION ALL SELECT 'purchase_order_line', id, 'bad id' FROM purchase_order_line GROUP BY id HAVING id IS NOT NULL AND count(*) > 1
  UNION ALL SELECT 'stock_move', NULL, 'bad id' FROM stock_move WHERE id IS NULL
  UNION ALL SELECT 'stock_move', id, 'bad id' FROM stock_move GROUP BY id HAVING id IS NOT NULL AND count(*) > 1
  UNION ALL SELECT 'stock_quant', NULL, 'bad id' FROM stock_quant WHERE id IS NULL
  UNION ALL SELECT 'stock_quant', id, 'bad id' FROM stock_quant GROUP BY id HAVING id IS NOT NULL AND count(*) > 1
  UNION ALL SELECT 'sale_order_line', id, 'orphan order' FROM sale_order_line
    WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT id FROM sale_order WHERE id IS NOT NULL)
  UNION ALL SELECT 'sale_order', id, 'orphan partner' FROM sale_order
    WHERE partner_id IS NOT NULL AND partner_id NOT IN (SELECT id FROM res_partner WHERE id IS NOT NULL)
  UNION ALL SELECT 'product_supplierinfo', id, 'orphan template' FROM product_supplierinfo
    WHERE product_tmpl_id IS NOT NULL AND product_tmpl_id NOT IN (SELECT id FROM product_template WHERE id IS NOT NULL)
  UNION ALL SELECT 'product_supplierinfo', id, 'orphan vendor' FROM product_supplierinfo
    WHERE name IS NOT NULL AND name NOT IN (SELECT id FROM res_partner WHERE id IS NOT NULL)
  UNION ALL SELECT 'res_partner', id, 'orphan state' FROM res_partner
    WHERE state_id IS NOT NULL AND state_id NOT IN (SELECT id FROM res_country_state WHERE id IS NOT NULL)
  UNION ALL SELECT 'sale_order_line', id, 'orphan product' FROM sale_order_line
    WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT k FROM variants WHERE k IS NOT NULL)
  UNION ALL SELECT 'purchase_order_line', id, 'orphan product' FROM purchase_order_line
    WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT k FROM variants WHERE k IS NOT NULL)
  UNION ALL SELECT 'stock_move', id, 'orphan product' FROM stock_move
    WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT k FROM variants WHERE k IS NOT NULL)
  UNION ALL SELECT 'stock_quant', id, 'orphan product' FROM stock_quant
    WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT k FROM variants WHERE k IS NOT NULL))
SELECT DISTINCT table_name, row_id, rule FROM v
