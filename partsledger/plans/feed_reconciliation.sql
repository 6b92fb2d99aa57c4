WITH feed AS (
  SELECT orderId, orderNumber, orderStatus, orderTotal FROM order_feed
  QUALIFY row_number() OVER (PARTITION BY orderId ORDER BY modifyDate DESC, received_at DESC NULLS LAST,
    (shipByDate IS NULL)::INT + (customerEmail IS NULL)::INT + (orderTotal IS NULL)::INT + (shippingAmount IS NULL)::INT
    + (requestedShippingService IS NULL)::INT + (tagIds IS NULL)::INT + (advancedOptions IS NULL)::INT
    + (shipTo IS NULL)::INT, orderNumber, orderStatus, orderTotal NULLS LAST) = 1),
goods AS (SELECT order_id, sum(price_total) AS goods FROM sale_order_line WHERE is_delivery = false GROUP BY order_id),
erp AS (SELECT o.id AS order_id, o.x_marketplace_id, o.state,
          coalesce(g.goods, 0) + coalesce(o.x_customer_delivery_paid, 0) AS total
        FROM sale_order o LEFT JOIN goods g ON g.order_id = o.id WHERE o.x_marketplace_id IS NOT NULL)
SELECT coalesce(f.orderNumber, e.x_marketplace_id) AS order_number, f.orderId, e.order_id, f.orderStatus AS feed_status,
  e.state AS erp_state, f.orderTotal AS feed_total, e.total AS erp_total, e.total - f.orderTotal AS difference,
  coalesce((f.orderStatus = 'cancelled') <> (e.state = 'cancel'), false) AS cancel_conflict
FROM feed f FULL JOIN erp e ON f.orderNumber = e.x_marketplace_id
