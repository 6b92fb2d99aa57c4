WITH docs AS (
WITH {{steps/supported_documents}}
,
fp AS (SELECT sku, CASE WHEN valid THEN brand END AS brand, CASE WHEN valid THEN part END AS part,
         CASE WHEN valid THEN case_qty END AS case_qty, valid FROM s7)
SELECT * FROM d
), hdr AS (
{{order_headers}}
), hol AS (
{{order_holds}}
), st AS (
{{resolve_states}}
), ln AS (
{{order_lines}}
), amb AS (
WITH {{steps/supported_documents}}
,
{{steps/resolved_items}}
SELECT DISTINCT orderId FROM res WHERE ambiguous
), zero_units AS (
WITH {{steps/supported_documents}}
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
