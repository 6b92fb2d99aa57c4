WITH {{steps/supported_documents}}
,
fp AS (SELECT sku, CASE WHEN valid THEN brand END AS brand, CASE WHEN valid THEN part END AS part,
         CASE WHEN valid THEN case_qty END AS case_qty, valid FROM s7)
SELECT orderId, orderNumber AS x_marketplace_id,
  (CASE advancedOptions.storeId WHEN 208908 THEN 'Amazon' WHEN 208909 THEN 'Amazon' WHEN 208910 THEN 'Ebay'
     WHEN 208913 THEN 'Shopify' WHEN 208917 THEN 'Walmart' ELSE 'Error' END) || ' ' || shipTo.country AS marketplace,
  TRY_STRPTIME(split_part(orderDate, '.', 1), '%Y-%m-%dT%H:%M:%S') AS date_order,
  CASE WHEN shipByDate IS NULL OR shipByDate = 'None' THEN TIMESTAMP '2024-12-22 00:00:00'
       ELSE TRY_STRPTIME(split_part(shipByDate, '.', 1), '%Y-%m-%dT%H:%M:%S') END AS commitment_date,
  CASE WHEN requestedShippingService IS NULL OR requestedShippingService = 'None' THEN NULL
       WHEN contains(requestedShippingService, 'Econ') OR contains(requestedShippingService, 'Std') THEN 'Standard'
       WHEN contains(requestedShippingService, 'Exp') THEN 'Expedited'
       WHEN contains(requestedShippingService, 'Second') THEN 'SecondDay' ELSE 'Standard' END AS service,
  shippingAmount AS paid, orderTotal >= 200 AS signature
FROM d
