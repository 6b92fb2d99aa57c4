SELECT channel, x_name, count(*) AS rows,
  list_sort(list_distinct(list(x_fee) FILTER (WHERE x_fee IS NOT NULL))) AS fees, min(id) AS first_id
FROM x_marketplace_sku GROUP BY channel, x_name
HAVING count(DISTINCT (coalesce(CAST(x_fee AS VARCHAR), '<null>') || '|' || coalesce(CAST(x_fee_fba AS VARCHAR), '<null>'))) >= 2
