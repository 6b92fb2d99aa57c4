WITH docs AS (
WITH {{steps/supported_documents}}
SELECT * FROM d
), amb AS (
WITH {{steps/supported_documents}}
,
{{steps/resolved_items}}
SELECT DISTINCT orderId FROM res WHERE ambiguous
), no_units AS (
WITH {{steps/supported_documents}}
,
{{steps/resolved_items}}
,
{{steps/item_lines}}
SELECT orderId FROM zero
), st AS (
{{resolve_states}}
), withheld AS (
{{margin_quarantine}}
), reasons AS (
  SELECT orderId, 'ambiguous product' AS reason FROM amb
  UNION SELECT orderId, 'no units' FROM no_units
  UNION SELECT orderId, 'unknown country' FROM docs WHERE shipTo.country IS NULL OR shipTo.country NOT IN ('US', 'CA')
  UNION SELECT orderId, 'unknown state' FROM st WHERE state_id IS NULL)
SELECT 'intake' AS stage, orderId AS order_id, list_sort(list(reason)) AS reasons FROM reasons GROUP BY orderId
UNION ALL SELECT job, order_id, reasons FROM withheld
