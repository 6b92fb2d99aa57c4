SELECT id AS quant_id, product_id, location_id, CAST(quantity - reserved_quantity AS DECIMAL(15,3)) AS available
FROM stock_quant
WHERE company_id = 1
  AND location_id NOT IN (1, 2, 3, 4, 5, 6, 9, 10, 11, 12, 13, 14, 15, 16, 17, 18, 19, 828, 4312, 4342)
