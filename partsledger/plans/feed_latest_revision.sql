WITH d AS (SELECT *, TRY_STRPTIME(split_part(modifyDate, '.', 1), '%Y-%m-%dT%H:%M:%S') AS modify_date,
             (CASE WHEN orderId IS NULL THEN 0 ELSE 1 END) + (CASE WHEN orderNumber IS NULL THEN 0 ELSE 1 END) + (CASE WHEN orderDate IS NULL THEN 0 ELSE 1 END) + (CASE WHEN modifyDate IS NULL THEN 0 ELSE 1 END) + (CASE WHEN shipByDate IS NULL THEN 0 ELSE 1 END) + (CASE WHEN orderStatus IS NULL THEN 0 ELSE 1 END) + (CASE WHEN customerEmail IS NULL THEN 0 ELSE 1 END) + (CASE WHEN orderTotal IS NULL THEN 0 ELSE 1 END) + (CASE WHEN shippingAmount IS NULL THEN 0 ELSE 1 END) + (CASE WHEN requestedShippingService IS NULL THEN 0 ELSE 1 END) + (CASE WHEN tagIds IS NULL THEN 0 ELSE 1 END) + (CASE WHEN advancedOptions IS NULL THEN 0 ELSE 1 END) + (CASE WHEN shipTo IS NULL THEN 0 ELSE 1 END) + (CASE WHEN items IS NULL THEN 0 ELSE 1 END) + (CASE WHEN received_at IS NULL THEN 0 ELSE 1 END) AS filled,
             CAST(count(*) OVER (PARTITION BY orderId) AS INTEGER) AS copies FROM order_feed)
SELECT orderId, orderNumber, orderStatus, modify_date, received_at, copies FROM d
QUALIFY row_number() OVER (PARTITION BY orderId ORDER BY modify_date DESC NULLS LAST, received_at DESC, filled DESC, orderNumber,
                                                  orderStatus) = 1
