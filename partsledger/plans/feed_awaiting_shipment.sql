SELECT orderId, orderNumber, advancedOptions.storeId AS store_id,
  TRY_STRPTIME(split_part(orderDate, '.', 1), '%Y-%m-%dT%H:%M:%S') AS order_date,
  CAST(len(items) AS INTEGER) AS item_count
FROM order_feed
WHERE orderStatus = 'awaiting_shipment' AND advancedOptions.storeId IN (208908, 208909, 208910, 208913, 208917)
