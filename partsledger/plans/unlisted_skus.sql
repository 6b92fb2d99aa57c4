WITH o AS (
  SELECT id, CASE WHEN x_marketplace_name IN ('Amazon US', 'Amazon CA', 'Amazon US FBA', 'Amazon FBA US',
                                              'Amazon CA FBA', 'Amazon FBA CA') THEN 'amazon'
                  WHEN x_marketplace_name = 'Walmart US' THEN 'walmart' END AS channel
  FROM sale_order)
SELECT o.channel, l.x_order_sku, count(*) AS lines, CAST(sum(l.price_total) AS DECIMAL(28,2)) AS revenue
FROM sale_order_line l JOIN o ON o.id = l.order_id
WHERE o.channel IS NOT NULL AND l.is_delivery IS NOT TRUE AND l.x_order_sku IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM x_marketplace_sku s WHERE s.channel = o.channel AND s.x_name = l.x_order_sku)
GROUP BY 1, 2
