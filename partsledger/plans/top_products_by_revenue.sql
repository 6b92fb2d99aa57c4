WITH rev AS (
  SELECT o.x_marketplace_name AS marketplace, l.product_id, CAST(sum(l.price_total) AS DECIMAL(28,2)) AS revenue
  FROM sale_order_line l JOIN sale_order o ON o.id = l.order_id
  WHERE l.is_delivery = false AND l.product_id IS NOT NULL AND o.state <> 'cancel'
  GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY marketplace ORDER BY revenue DESC, product_id) AS INTEGER) AS rank
      FROM rev)
SELECT marketplace, rank, product_id, revenue FROM r WHERE rank <= 10
