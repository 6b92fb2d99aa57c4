SELECT s.name AS "NAME", CAST(round(sum(l.price_total), 0) AS BIGINT) AS "Sales"
FROM sale_order_line l JOIN sale_order o ON l.order_id = o.id
JOIN res_partner p ON o.partner_id = p.id JOIN res_country_state s ON p.state_id = s.id
WHERE l.is_delivery = false AND s.name NOT IN ('CALIFORNIA', 'IOWA')
GROUP BY s.name
