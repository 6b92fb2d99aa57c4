WITH {{steps/supported_documents}}
,
{{steps/resolved_items}}
SELECT res.orderId, res.item_index, res.product_tmpl_id, a.variant AS product_id, res.method
FROM res LEFT JOIN active a ON a.id = res.product_tmpl_id
WHERE res.orderId NOT IN (SELECT orderId FROM res WHERE ambiguous)
