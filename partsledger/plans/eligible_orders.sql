WITH sk AS (SELECT sku, string_split(sku, '-') AS tok
            FROM (SELECT DISTINCT unnest(items).sku AS sku FROM order_feed) WHERE sku IS NOT NULL),
{{steps/sku_parts}},
parsed AS (SELECT sku, CASE WHEN valid THEN version END AS version, CASE WHEN valid THEN supplier END AS supplier, valid FROM s7),
{{steps/latest_documents}},
cand AS (SELECT * FROM latest WHERE orderStatus = 'awaiting_shipment'
           AND advancedOptions.storeId IN (208908, 208909, 208910, 208913, 208917) AND customerEmail IS NOT NULL),
items AS (SELECT c.orderId, c.tagIds, i.sku FROM cand c, unnest(c.items) AS u(i)),
eligible AS (SELECT DISTINCT c.orderId, c.orderNumber, c.received_at FROM cand c
  WHERE EXISTS (SELECT 1 FROM items it JOIN parsed p ON p.sku = it.sku
                WHERE it.orderId = c.orderId AND p.valid AND (p.supplier = 'WH' OR (p.version = 'PS5' AND c.tagIds IS NULL)))),
fresh AS (SELECT * FROM eligible e WHERE NOT EXISTS (SELECT 1 FROM sale_order o WHERE o.x_marketplace_id = e.orderNumber)),
new AS (SELECT orderId, orderNumber FROM fresh
        QUALIFY row_number() OVER (PARTITION BY orderNumber ORDER BY received_at, orderId) = 1)
SELECT orderId, orderNumber FROM eligible
