SELECT id AS move_id, product_id, date, product_uom_qty, price_unit,
  CAST(row_number() OVER (PARTITION BY product_id ORDER BY date DESC, id DESC) AS INTEGER) AS rank
FROM stock_move
WHERE state = 'done' AND contains(reference, 'IN/') AND starts_with(origin, 'P')
  AND price_unit IS NOT NULL AND price_unit <> 0
