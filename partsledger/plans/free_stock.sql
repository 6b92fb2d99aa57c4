SELECT product_id, CAST(sum(quantity) - sum(reserved_quantity) AS DECIMAL(24,3)) AS free
FROM stock_quant
WHERE company_id = 1 AND location_id NOT IN (1, 2, 3, 4, 5, 6, 9, 10, 11, 12, 13, 14, 15, 16, 17, 18, 19, 828, 4312)
GROUP BY product_id
