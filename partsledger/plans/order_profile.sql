WITH lp AS (
WITH {{steps/supported_documents}}
,
{{steps/resolved_items}}
,
itf AS (SELECT d.orderId, CAST(u.pos - 1 AS INTEGER) AS item_index, u.i.sku AS sku, u.i.quantity AS quantity,
          u.i.unitPrice AS unitPrice, u.i.lineItemKey AS lik, d.advancedOptions.storeId AS store,
          TRY_STRPTIME(split_part(d.orderDate, '.', 1), '%Y-%m-%dT%H:%M:%S') AS od,
          CASE WHEN d.shipByDate = 'None' THEN NULL ELSE TRY_STRPTIME(split_part(d.shipByDate, '.', 1), '%Y-%m-%dT%H:%M:%S') END AS sd
        FROM d, unnest(d.items) WITH ORDINALITY AS u(i, pos)),
l AS (SELECT res.orderId, res.item_index, a.variant AS product_id, CAST(fp.case_qty * itf.quantity AS INTEGER) AS units,
        itf.unitPrice, itf.quantity, itf.lik, itf.store, itf.od, itf.sd
      FROM res JOIN active a ON a.id = res.product_tmpl_id JOIN itf USING (orderId, item_index) JOIN fp ON fp.sku = itf.sku
      WHERE res.orderId NOT IN (SELECT orderId FROM res WHERE ambiguous)),
zero AS (SELECT DISTINCT orderId FROM l WHERE coalesce(units, 0) = 0)
SELECT l.orderId, l.item_index, l.units, l.product_id, res.product_tmpl_id, fp.part
FROM l JOIN res USING (orderId, item_index) JOIN itf USING (orderId, item_index) JOIN fp ON fp.sku = itf.sku
WHERE l.orderId NOT IN (SELECT orderId FROM zero)
)
SELECT lp.orderId, CAST(sum(coalesce(t.weight, 0) * lp.units) AS DECIMAL(24,3)) AS weight,
  coalesce(bool_or(coalesce(t.x_chemical, false)), false) AS chemical
FROM lp LEFT JOIN product_template t ON t.id = lp.product_tmpl_id GROUP BY lp.orderId
