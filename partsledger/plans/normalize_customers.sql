WITH {{steps/supported_documents}}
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
SELECT d.orderId, d.shipTo.name AS name, d.customerEmail AS email,
  replace(replace(replace(split_part(d.shipTo.phone, ' ext.', 1), '+1', ''), '-', ''), ' ', '') AS phone,
  CASE WHEN trim(d.shipTo.street1) = '' OR d.shipTo.street1 = 'None' OR trim(d.shipTo.street1) = 'None' THEN NULL ELSE d.shipTo.street1 END AS street,
  CASE WHEN trim(d.shipTo.street2) = '' OR d.shipTo.street2 = 'None' OR trim(d.shipTo.street2) = 'None' THEN NULL ELSE d.shipTo.street2 END AS street2,
  d.shipTo.city AS city, split_part(d.shipTo.postalCode, '-', 1) AS zip,
  CASE d.shipTo.country WHEN 'US' THEN 233 WHEN 'CA' THEN 38 END::BIGINT AS country_id, b.state_id
FROM d LEFT JOIN best b USING (orderId)
