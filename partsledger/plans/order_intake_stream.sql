WITH created_rows AS (
WITH docs AS (
WITH {{steps/first_documents}}
,
fp AS (SELECT sku, CASE WHEN valid THEN brand END AS brand, CASE WHEN valid THEN part END AS part,
         CASE WHEN valid THEN case_qty END AS case_qty, valid FROM s7)
SELECT * FROM d
), hdr AS (
WITH {{steps/first_documents}}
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
), hol AS (
WITH {{steps/first_documents}}
,
{{steps/resolved_items}}
,
itq AS (SELECT d.orderId, CAST(u.pos - 1 AS INTEGER) AS item_index, u.i.sku AS sku, u.i.quantity AS quantity,
          u.i.unitPrice AS unitPrice FROM d, unnest(d.items) WITH ORDINALITY AS u(i, pos)),
unres AS (SELECT res.orderId, string_agg(coalesce(itq.sku, 'None') || ' Quantity in order ' || CAST(itq.quantity AS VARCHAR)
                   || ' Total price for product ' || CAST(CAST(itq.unitPrice * itq.quantity AS DECIMAL(38,2)) AS VARCHAR)
                   || ' ', '' ORDER BY res.item_index) AS missing
          FROM res LEFT JOIN active a ON a.id = res.product_tmpl_id JOIN itq USING (orderId, item_index)
          WHERE a.variant IS NULL AND res.orderId NOT IN (SELECT orderId FROM res WHERE ambiguous)
          GROUP BY res.orderId),
h AS (SELECT d.orderId, u.missing,
        coalesce(regexp_full_match(d.shipTo.phone, '[0-9]+') AND length(d.shipTo.phone) < 10, false) AS bad_phone,
        coalesce(d.shipTo.addressVerified = 'Address validation failed', false) AS failed,
        coalesce(contains(d.shipTo.street1, 'PO BOX'), false) AS po_box
      FROM d LEFT JOIN unres u USING (orderId)),
n AS (SELECT orderId, po_box, (missing IS NOT NULL OR failed OR bad_phone) AS held,
        (CASE WHEN missing IS NOT NULL THEN 'Order not found products: ' || missing
              WHEN missing IS NOT NULL OR failed OR bad_phone
                THEN 'Address validation failed' || CASE WHEN bad_phone THEN ', invalid phone' ELSE '' END
              ELSE '' END) || CASE WHEN po_box THEN ' PO BOX' ELSE '' END AS note
      FROM h)
SELECT orderId, held, po_box, CASE WHEN note <> '' THEN note END AS note FROM n
), st AS (
WITH {{steps/first_documents}}
,
fp AS (SELECT sku, CASE WHEN valid THEN brand END AS brand, CASE WHEN valid THEN part END AS part,
         CASE WHEN valid THEN case_qty END AS case_qty, valid FROM s7)
,
w AS (SELECT orderId, lower(replace(shipTo.state, '.', '')) AS t,
        CASE shipTo.country WHEN 'US' THEN 233 WHEN 'CA' THEN 38 END AS country_id FROM d),
m AS (SELECT w.orderId, s.id,
        CASE WHEN length(w.t) = 2 THEN lower(s.code) = w.t ELSE lower(s.name) = w.t END AS exact
      FROM w JOIN res_country_state s ON s.country_id = w.country_id
      WHERE (length(w.t) = 2 AND starts_with(lower(s.code), w.t)) OR (length(w.t) > 2 AND contains(lower(s.name), w.t))),
best AS (SELECT orderId, id AS state_id FROM m
         QUALIFY row_number() OVER (PARTITION BY orderId ORDER BY CASE WHEN exact THEN 0 ELSE 1 END, id) = 1)
SELECT w.orderId, b.state_id FROM w LEFT JOIN best b USING (orderId)
), ln AS (
WITH {{steps/first_documents}}
,
{{steps/resolved_items}}
,
{{steps/item_lines}}
SELECT orderId, item_index, product_id, units,
  CAST(CAST(((2 * CAST(unitPrice * 100 AS BIGINT) + units) // (2 * units)) * quantity AS DECIMAL(18,0)) * 0.01
       AS DECIMAL(18,2)) AS price_unit,
  CAST(floor(date_diff('second', od, sd) / 86400) AS INTEGER) AS lead_days, CAST(3 AS BIGINT) AS route_id,
  CASE WHEN store IN (208908, 208909) AND country IS NOT NULL THEN lik END AS line_item_key
FROM l WHERE orderId NOT IN (SELECT orderId FROM zero)
), amb AS (
WITH {{steps/first_documents}}
,
{{steps/resolved_items}}
SELECT DISTINCT orderId FROM res WHERE ambiguous
), zero_units AS (
WITH {{steps/first_documents}}
,
{{steps/resolved_items}}
,
{{steps/item_lines}}
SELECT orderId FROM zero
),
free AS (SELECT product_id, sum(quantity) - sum(reserved_quantity) AS free FROM stock_quant
         WHERE company_id = 1 AND location_id NOT IN (1, 2, 3, 4, 5, 6, 9, 10, 11, 12, 13, 14, 15, 16, 17, 18, 19, 828, 4312)
         GROUP BY product_id),
short AS (SELECT ln.orderId, bool_or(f.free IS NULL OR ln.units > f.free) AS short
          FROM ln LEFT JOIN free f ON f.product_id = ln.product_id GROUP BY ln.orderId),
counts AS (SELECT orderId, CAST(count(*) AS INTEGER) AS lines FROM ln GROUP BY orderId),
rejected AS (
  SELECT orderId FROM amb UNION SELECT orderId FROM zero_units
  UNION SELECT orderId FROM docs WHERE shipTo.country IS NULL OR shipTo.country NOT IN ('US', 'CA')
  UNION SELECT orderId FROM st WHERE state_id IS NULL)
SELECT h.orderId, h.x_marketplace_id, h.marketplace, h.date_order, h.service, h.paid, h.signature,
  o.held, o.note, coalesce(s.short, false) AS short, coalesce(c.lines, 0) AS lines
FROM hdr h JOIN hol o USING (orderId) LEFT JOIN short s USING (orderId) LEFT JOIN counts c USING (orderId)
WHERE h.orderId NOT IN (SELECT orderId FROM rejected)
), ids AS (
WITH sk AS (SELECT sku, string_split(sku, '-') AS tok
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
latest AS (SELECT * REPLACE (CAST(dense_rank() OVER (ORDER BY orderNumber) AS BIGINT) AS orderId) FROM latest0)
SELECT CAST(dense_rank() OVER (ORDER BY orderNumber) AS BIGINT) AS k, orderId AS feed_order_id FROM latest0)
SELECT ids.feed_order_id AS orderId, cr.* EXCLUDE (orderId) FROM created_rows cr JOIN ids ON ids.k = cr.orderId
