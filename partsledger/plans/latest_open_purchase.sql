SELECT product_id, price_unit, id AS purchase_line_id FROM purchase_order_line
WHERE product_id IS NOT NULL AND state <> 'done' AND product_uom_qty > qty_received AND price_unit > 0
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY write_date DESC, id DESC) = 1
