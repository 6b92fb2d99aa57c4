sk AS (SELECT sku, string_split(sku, '-') AS tok
            FROM (SELECT DISTINCT unnest(items).sku AS sku FROM order_feed) WHERE sku IS NOT NULL),
{{steps/sku_parts}},
parsed AS (SELECT sku, CASE WHEN valid THEN version END AS version, CASE WHEN valid THEN supplier END AS supplier, valid FROM s7),
fdocs AS (SELECT *, hash(orderId, orderNumber, received_at, modifyDate, orderStatus, CAST(items AS VARCHAR),
                          CAST(tagIds AS VARCHAR)) AS doc_key,
                 (CASE WHEN orderId IS NULL THEN 0 ELSE 1 END) + (CASE WHEN orderNumber IS NULL THEN 0 ELSE 1 END) + (CASE WHEN orderDate IS NULL THEN 0 ELSE 1 END) + (CASE WHEN modifyDate IS NULL THEN 0 ELSE 1 END) + (CASE WHEN shipByDate IS NULL THEN 0 ELSE 1 END) + (CASE WHEN orderStatus IS NULL THEN 0 ELSE 1 END) + (CASE WHEN customerEmail IS NULL THEN 0 ELSE 1 END) + (CASE WHEN orderTotal IS NULL THEN 0 ELSE 1 END) + (CASE WHEN shippingAmount IS NULL THEN 0 ELSE 1 END) + (CASE WHEN requestedShippingService IS NULL THEN 0 ELSE 1 END) + (CASE WHEN tagIds IS NULL THEN 0 ELSE 1 END) + (CASE WHEN advancedOptions IS NULL THEN 0 ELSE 1 END) + (CASE WHEN shipTo IS NULL THEN 0 ELSE 1 END) + (CASE WHEN items IS NULL THEN 0 ELSE 1 END) + (CASE WHEN received_at IS NULL THEN 0 ELSE 1 END) AS filled FROM order_feed
           WHERE orderStatus = 'awaiting_shipment' AND advancedOptions.storeId IN (208908, 208909, 208910, 208913, 208917)
             AND customerEmail IS NOT NULL),
fitems AS (SELECT d.doc_key, d.tagIds, u.i.sku AS sku FROM fdocs d, unnest(d.items) AS u(i)),
fok AS (SELECT DISTINCT fi.doc_key FROM fitems fi JOIN parsed p ON p.sku = fi.sku
        WHERE p.valid AND (p.supplier = 'WH' OR (p.version = 'PS5' AND fi.tagIds IS NULL))),
latest0 AS (SELECT * EXCLUDE (doc_key) FROM fdocs WHERE doc_key IN (SELECT doc_key FROM fok)
            QUALIFY row_number() OVER (PARTITION BY orderNumber ORDER BY received_at, orderId,
                TRY_STRPTIME(split_part(modifyDate, '.', 1), '%Y-%m-%dT%H:%M:%S') DESC NULLS LAST, filled DESC, orderStatus) = 1),
latest AS (SELECT * REPLACE (CAST(dense_rank() OVER (ORDER BY orderNumber) AS BIGINT) AS orderId) FROM latest0),
{{steps/supported_orders}}
