WITH {{steps/supported_documents}}
,
{{steps/resolved_items}}
,
{{steps/item_lines}}
SELECT orderId, item_index, product_id, units,
  CAST(CAST(((2 * CAST(unitPrice * 100 AS BIGINT) + units) // (2 * units)) * quantity AS DECIMAL(18,0)) * 0.01
       AS DECIMAL(18,2)) AS price_unit,
  CAST(floor(date_diff('second', od, sd) / 86400) AS INTEGER) AS lead_days, CAST(3 AS BIGINT) AS route_id,
  CASE WHEN store IN (208908, 208909) AND country IS NOT NULL THEN lik END AS line_item_key
FROM l WHERE orderId NOT IN (SELECT orderId FROM zero UNION SELECT orderId FROM res WHERE ambiguous)
