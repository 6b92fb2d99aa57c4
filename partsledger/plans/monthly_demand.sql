WITH b AS (SELECT TIMESTAMP '2024-12-01' AS m0, TIMESTAMP '2024-11-01' AS m1, TIMESTAMP '2024-10-01' AS m2)
SELECT product_id,
  CAST(sum(CASE WHEN create_date >= m2 AND create_date < m1 THEN product_uom_qty END) AS DECIMAL(24,3)) AS two_months_ago,
  CAST(sum(CASE WHEN create_date >= m1 AND create_date < m0 THEN product_uom_qty END) AS DECIMAL(24,3)) AS last_month,
  CAST(sum(CASE WHEN create_date >= m0 THEN product_uom_qty END) AS DECIMAL(24,3)) AS this_month
FROM sale_order_line, b
WHERE product_id IS NOT NULL AND create_date >= m2
GROUP BY product_id
