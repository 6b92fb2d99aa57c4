WITH {{steps/supported_documents}}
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
