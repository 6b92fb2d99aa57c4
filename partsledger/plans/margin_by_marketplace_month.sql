WITH wm AS (
{{warehouse_margin}}
), dm AS (
{{dropship_margin}}
),
priced AS (SELECT order_id, 'warehouse' AS job, margin, ratio FROM wm
           UNION ALL SELECT order_id, 'dropship', margin, ratio FROM dm)
SELECT o.x_marketplace_name AS marketplace, CAST(date_trunc('month', o.date_order) AS DATE) AS month, p.job,
  count(*) AS orders, CAST(sum(p.margin) AS DECIMAL(28,2)) AS margin, avg(p.ratio) AS mean_ratio
FROM priced p JOIN sale_order o ON o.id = p.order_id
GROUP BY 1, 2, 3
