WITH c AS (SELECT x_marketplace_name AS marketplace, partner_id, count(*) AS n FROM sale_order
           WHERE state <> 'cancel' GROUP BY 1, 2)
SELECT marketplace, count(*) AS customers, count(*) FILTER (WHERE n >= 2) AS repeaters,
  (count(*) FILTER (WHERE n >= 2))::DOUBLE / count(*) AS share
FROM c GROUP BY marketplace
