sk AS (SELECT sku, string_split(sku, '-') AS tok
            FROM (SELECT DISTINCT unnest(items).sku AS sku FROM order_feed) WHERE sku IS NOT NULL),
{{steps/sku_parts}},
parsed AS (SELECT sku, CASE WHEN valid THEN version END AS version, CASE WHEN valid THEN supplier END AS supplier, valid FROM s7),
{{steps/latest_documents}},
{{steps/supported_orders}}
