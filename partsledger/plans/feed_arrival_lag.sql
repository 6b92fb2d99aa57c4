WITH d AS (
  SELECT advancedOptions.storeId AS store_id, received_at,
    TRY_STRPTIME(split_part(orderDate, '.', 1), '%Y-%m-%dT%H:%M:%S') AS order_date
  FROM order_feed)
SELECT store_id, CAST(date_trunc('month', order_date) AS DATE) AS month, count(*) AS documents,
  count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(order_date) > 86400000000) AS late,
  max((epoch_us(received_at) - epoch_us(order_date)) / 3600000000.0) AS max_lag_hours
FROM d WHERE order_date IS NOT NULL GROUP BY 1, 2
