SELECT order_id,
  list({'line_id': id, 'product_id': product_id, 'product_uom_qty': product_uom_qty,
        'price_total': price_total, 'is_delivery': is_delivery} ORDER BY id) AS lines
FROM sale_order_line GROUP BY order_id
