WITH ln AS (
{{order_lines}}
),
free AS (SELECT product_id, sum(quantity) - sum(reserved_quantity) AS free FROM stock_quant
         WHERE company_id = 1 AND location_id NOT IN (1, 2, 3, 4, 5, 6, 9, 10, 11, 12, 13, 14, 15, 16, 17, 18, 19, 828, 4312)
         GROUP BY product_id)
SELECT ln.orderId, bool_or(f.free IS NULL OR ln.units > f.free) AS short
FROM ln LEFT JOIN free f ON f.product_id = ln.product_id GROUP BY ln.orderId
