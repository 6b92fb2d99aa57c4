WITH created AS (
{{order_intake}}
), hol AS (
{{order_holds}}
), st AS (
{{resolve_states}}
), prof AS (
WITH lp AS (
WITH {{steps/supported_documents}}
,
{{steps/resolved_items}}
,
{{steps/item_lines}}
SELECT l.orderId, l.item_index, l.units, l.product_id, res.product_tmpl_id, fp.part
FROM l JOIN res USING (orderId, item_index) JOIN itf USING (orderId, item_index) JOIN fp ON fp.sku = itf.sku
WHERE l.orderId NOT IN (SELECT orderId FROM zero)
)
SELECT lp.orderId, CAST(sum(coalesce(t.weight, 0) * lp.units) AS DECIMAL(24,3)) AS weight,
  coalesce(bool_or(coalesce(t.x_chemical, false)), false) AS chemical
FROM lp LEFT JOIN product_template t ON t.id = lp.product_tmpl_id GROUP BY lp.orderId
), docs AS (
WITH {{steps/supported_documents}}
,
fp AS (SELECT sku, CASE WHEN valid THEN brand END AS brand, CASE WHEN valid THEN part END AS part,
         CASE WHEN valid THEN case_qty END AS case_qty, valid FROM s7)
SELECT * FROM d
)
SELECT c.orderId, c.service, st.state_id, coalesce(p.weight, CAST(0 AS DECIMAL(24,3))) AS weight,
  coalesce(p.chemical, false) AS chemical, d.orderTotal AS order_total
FROM created c JOIN hol USING (orderId) LEFT JOIN st USING (orderId) LEFT JOIN prof p USING (orderId)
JOIN docs d USING (orderId)
WHERE c.marketplace = 'Amazon US' AND c.service IS NOT NULL AND NOT c.held AND NOT c.short AND NOT hol.po_box
